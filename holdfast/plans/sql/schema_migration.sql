SELECT customer_id, zip_code,
       CASE WHEN lat_long IS NOT NULL THEN split_part(lat_long, ',', 1) END AS latitude,
       CASE WHEN lat_long IS NOT NULL THEN split_part(lat_long, ',', 2) END AS longitude,
       CASE WHEN zip_code IS NULL THEN 'null_zip'
            WHEN NOT EXISTS (FROM demographics d WHERE d.customer_id = l.customer_id) THEN 'no_customer'
            WHEN NOT EXISTS (FROM population p WHERE p.zip_code = l.zip_code) THEN 'no_population'
            WHEN NOT EXISTS (FROM income i WHERE i.zip_code = l.zip_code) THEN 'no_income'
            ELSE 'ok' END AS status
FROM customer_location l
