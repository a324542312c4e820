SELECT * FROM full_view ORDER BY customer_id LIMIT 50
