WITH moments AS (
    SELECT customer_id, feature, avg(target) OVER everyone AS u, u * (1 - u) AS s,
           count(target) OVER alike AS n, avg(target) OVER alike AS m, m * (1 - m) AS v
    FROM encoder_inputs WINDOW everyone AS (PARTITION BY feature), alike AS (PARTITION BY feature, category)
), codes AS (
    SELECT customer_id, feature, n * s / nullif(n * s + v, 0) AS w, coalesce(w * m + (1 - w) * u, u) AS code FROM moments
)
SELECT customer_id, max(code) FILTER (feature = 'city') AS city_code, max(code) FILTER (feature = 'offer') AS offer_code,
       max(code) FILTER (feature = 'internet_type') AS internet_type_code
FROM codes GROUP BY customer_id
