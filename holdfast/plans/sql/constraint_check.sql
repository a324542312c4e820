SELECT 'customer_location' AS table_name, 'not_null' AS rule_name, customer_id AS row_key, zip_code AS bad_value
FROM customer_location WHERE zip_code IS NULL
UNION ALL SELECT 'population', 'not_null', id::VARCHAR, zip_code FROM population WHERE zip_code IS NULL
UNION ALL SELECT 'population', 'unique', id::VARCHAR, zip_code FROM population QUALIFY count(zip_code) OVER (PARTITION BY zip_code) > 1
UNION ALL SELECT 'customer_location', 'fk_demographics', customer_id, customer_id FROM customer_location ANTI JOIN demographics USING (customer_id)
UNION ALL SELECT 'churn_service', 'fk_demographics', customer_id, customer_id FROM churn_service ANTI JOIN demographics USING (customer_id)
UNION ALL SELECT 'churn_status', 'fk_demographics', customer_id, customer_id FROM churn_status ANTI JOIN demographics USING (customer_id)
UNION ALL SELECT 'customer_location', 'fk_population', customer_id, zip_code
          FROM customer_location ANTI JOIN population USING (zip_code) WHERE zip_code IS NOT NULL
UNION ALL SELECT 'customer_location', 'fk_income', customer_id, zip_code
          FROM customer_location ANTI JOIN income USING (zip_code) WHERE zip_code IS NOT NULL
