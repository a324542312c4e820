-- One row per customer and target-encoded feature, with rare cities folded together.
SELECT * FROM (
    SELECT customer_id, target, offer, plain_internet_type AS internet_type,
           CASE WHEN city IS NOT NULL AND count(target) OVER (PARTITION BY city) > 20 THEN city ELSE 'OTHER' END AS city
    FROM customers
) UNPIVOT INCLUDE NULLS (category FOR feature IN (city, offer, internet_type))
