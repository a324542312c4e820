SELECT column_name, distinct_count,
       CASE WHEN column_name = 'customer_id' THEN 'key'
            WHEN ends_with(column_name, '_id') THEN 'id'
            WHEN distinct_count <= 1 THEN 'constant'
            WHEN column_name IN (SELECT column_name FROM declared_columns WHERE max_length IS NULL) OR column_name = 'zip_population'
                THEN CASE WHEN distinct_count > 2 THEN 'interval' ELSE 'binary' END
            ELSE 'categorical' END AS column_role
FROM (SELECT count(DISTINCT COLUMNS(*)) FROM full_view) UNPIVOT (distinct_count FOR column_name IN (COLUMNS(*)))
