SELECT request_id, line_no, customer_id, age::DOUBLE AS age, senior, married, dependents,
       number_of_dependents::DOUBLE AS number_of_dependents, city, lat AS latitude, lon AS longitude,
       zip_population::DOUBLE AS zip_population, median_income::DOUBLE AS median_income, reffered_friend,
       n_refferals::DOUBLE AS n_refferals, tenure_months::DOUBLE AS tenure_months,
       CASE WHEN offer = 'None' THEN 'Offer wasn''t made' ELSE offer END AS offer,
       phone_service, multiple_lines, interntet_service,
       CASE WHEN interntet_service = 'No' THEN 'No internet' ELSE internet_type END AS internet_type,
       avg_monthly_gb_download::DOUBLE AS avg_monthly_gb_download, online_security, online_backup, device_prot_plan,
       premium_support, streaming_tv, streaming_movies, streaming_music, unlimited_data, contract, paperless_billing,
       payment_method, COLUMNS('^(monthly_charge|total_.*|satisfaction_score|cltv)$')::DOUBLE
FROM checked_requests
WHERE has_valid_inputs
