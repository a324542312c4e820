-- Every customer's area income, with gaps filled from the five nearest donors.
WITH units AS (
    SELECT CASE WHEN min(north) < max(north) THEN stddev_pop(north) ELSE 1e5 END AS north_unit,
           CASE WHEN min(east) < max(east) THEN stddev_pop(east) ELSE 1e5 END AS east_unit
    FROM labelled JOIN positions USING (customer_id)
), donors AS (
    SELECT customer_id, north, east, median_income::DOUBLE AS income
    FROM labelled JOIN positions USING (customer_id) WHERE median_income IS NOT NULL
), gaps AS (
    SELECT DISTINCT north, east FROM customers JOIN positions USING (customer_id) WHERE median_income IS NULL
), nearest AS (
    SELECT g.north, g.east, income,
           sqrt(pow((g.north - d.north) / north_unit, 2) + pow((g.east - d.east) / east_unit, 2)) AS distance
    FROM gaps g, donors d, units
    QUALIFY row_number() OVER (PARTITION BY g.north, g.east ORDER BY distance, d.customer_id) <= 5
), estimates AS (
    SELECT north, east, coalesce(avg(income) FILTER (distance = 0), sum(income / distance) / sum(1 / distance)) AS estimate
    FROM nearest GROUP BY ALL
)
SELECT customer_id, target,
       coalesce(median_income::DOUBLE, estimate, (SELECT avg(median_income::DOUBLE) FROM labelled)) AS income,
       CASE WHEN median_income IS NOT NULL THEN 'observed' WHEN estimate IS NOT NULL THEN 'neighbors' ELSE 'mean' END AS origin
FROM customers LEFT JOIN positions USING (customer_id) LEFT JOIN estimates USING (north, east)
