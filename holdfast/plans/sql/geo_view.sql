SELECT customer_id, gender, age, married, location_id, country, state, city, zip_code, latitude, longitude,
       zip_population AS population, total_revenue, churn_label
FROM full_view
