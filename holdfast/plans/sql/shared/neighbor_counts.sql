-- For each customer with coordinates, the other labelled customers within 10 km.
WITH residents AS (
    SELECT north AS other_north, east AS other_east, count(*) AS n FROM labelled JOIN positions USING (customer_id) GROUP BY ALL
), nearby AS (
    SELECT north, east, sum(n) AS n FROM place_distances JOIN residents USING (other_north, other_east) WHERE km <= 10 GROUP BY ALL
)
SELECT customer_id, target, (coalesce(n, 0) - (target IS NOT NULL)::INTEGER)::BIGINT AS neighbors
FROM customers JOIN positions USING (customer_id) LEFT JOIN nearby USING (north, east)
