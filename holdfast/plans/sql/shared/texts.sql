-- One row per customer and uncleaned categorical column, nulls included.
SELECT customer_id, target, feature, category,
       CASE WHEN feature IN ('gender', 'offer', 'internet_type', 'contract', 'payment_method') THEN 'profile'
            WHEN feature IN ('city', 'zip_code') THEN 'place'
            WHEN feature IN ('customer_status', 'churn_label', 'churn_category', 'churn_reason') THEN 'outcome'
            ELSE 'flag' END AS kind
FROM customers UNPIVOT INCLUDE NULLS (category FOR feature IN (
    senior, married, dependents, reffered_friend, phone_service, multiple_lines, interntet_service, online_security,
    online_backup, device_prot_plan, premium_support, streaming_tv, streaming_movies, streaming_music, unlimited_data,
    paperless_billing, gender, offer, internet_type, contract, payment_method, city, zip_code,
    customer_status, churn_label, churn_category, churn_reason))
