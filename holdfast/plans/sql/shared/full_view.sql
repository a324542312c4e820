-- Every customer with all stored columns, uncleaned.
SELECT d.*,
       l.* EXCLUDE (customer_id, lat_long),
       CASE WHEN lat_long IS NOT NULL THEN split_part(lat_long, ',', 1) END AS latitude,
       CASE WHEN lat_long IS NOT NULL THEN split_part(lat_long, ',', 2) END AS longitude,
       p.population AS zip_population,
       i.* EXCLUDE (zip_code),
       v.* EXCLUDE (customer_id),
       s.* EXCLUDE (customer_id, quarter)
FROM demographics d
LEFT JOIN customer_location l ON l.customer_id = d.customer_id
LEFT JOIN churn_service v ON v.customer_id = d.customer_id
LEFT JOIN churn_status s ON s.customer_id = d.customer_id
LEFT JOIN (SELECT * FROM population QUALIFY id = min(id) OVER (PARTITION BY zip_code)) p ON p.zip_code = l.zip_code
LEFT JOIN income i ON i.zip_code = l.zip_code
