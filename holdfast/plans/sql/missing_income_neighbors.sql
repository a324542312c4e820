WITH gaps AS (
    SELECT customer_id, north, east FROM labelled JOIN positions USING (customer_id) WHERE median_income IS NULL
), pairs AS (
    SELECT a.customer_id, b.customer_id AS other, km
    FROM gaps a JOIN place_distances USING (north, east) JOIN gaps b ON b.north = other_north AND b.east = other_east
    WHERE a.customer_id <> b.customer_id
)
SELECT customer_id, min({'km': km, 'id': other}).id AS nearest_customer_id, min(km) AS distance_km,
       count(*) FILTER (km <= 20) AS neighbors_within_20km, neighbors_within_20km = 0 AS is_isolated
FROM gaps LEFT JOIN pairs USING (customer_id) GROUP BY customer_id
