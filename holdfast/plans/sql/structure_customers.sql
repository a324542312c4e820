SELECT v.* EXCLUDE (location_id, country, state, service_id, quarter, status_id, customer_status, churn_score) REPLACE (
           lat AS latitude,
           lon AS longitude,
           CASE WHEN offer = 'None' THEN 'Offer wasn''t made' ELSE offer END AS offer,
           CASE WHEN interntet_service = 'No' THEN 'No internet' ELSE internet_type END AS internet_type,
           CASE WHEN regexp_matches(churn_category, '[^\pZ\t-\r\x85]') THEN churn_category ELSE 'did not churn' END AS churn_category,
           CASE WHEN regexp_matches(churn_reason, '[^\pZ\t-\r\x85]') THEN churn_reason ELSE 'did not churn' END AS churn_reason),
       CASE churn_label WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS target
FROM full_view v LEFT JOIN positions USING (customer_id)
WHERE customer_status IS DISTINCT FROM 'Joined'
