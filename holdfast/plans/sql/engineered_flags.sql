SELECT customer_id, (age IS NULL)::INTEGER AS missing_age, (median_income IS NULL)::INTEGER AS missing_median_income,
       coalesce(total_refunds > 0, false)::INTEGER AS refund_present,
       (len([a FOR a IN [online_security, online_backup, device_prot_plan, premium_support] IF a = 'Yes']) >= 3)::INTEGER AS premium_services,
       coalesce(tenure_months <= 6, false)::INTEGER AS is_new_client
FROM full_view
