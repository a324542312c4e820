-- The columns of the stored tables with their types and, for text, their longest allowed length.
SELECT table_name AS target_table, column_name, ordinal_position AS position, data_type,
       CASE WHEN data_type <> 'VARCHAR' THEN NULL
            WHEN column_name IN ('zip_code', 'quarter') THEN 5
            WHEN column_name IN ('customer_id', 'location_id', 'service_id', 'status_id', 'internet_type', 'customer_status') THEN 50
            WHEN column_name IN ('country', 'state', 'city', 'lat_long', 'offer', 'contract', 'payment_method', 'churn_category') THEN 100
            WHEN column_name = 'churn_reason' THEN 200
            ELSE 10 END AS max_length
FROM information_schema.columns
WHERE table_name IN ('demographics', 'customer_location', 'churn_service', 'churn_status', 'population', 'income')
