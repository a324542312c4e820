WITH filled AS (
    SELECT customer_id, target, coalesce(age::DOUBLE, (SELECT median(age::DOUBLE) FROM labelled)) AS age_filled FROM customers
), edges AS (
    -- Six times each edge, which is a whole number of half years and so compares exactly.
    SELECT DISTINCT sorted[1 + steps // 6] * (6 - steps % 6) + coalesce(sorted[2 + steps // 6], 0) * (steps % 6) AS sixfold
    FROM (SELECT sorted, unnest(range(1, 6)) * (len(sorted) - 1) AS steps
          FROM (SELECT list(age_filled ORDER BY age_filled) AS sorted FROM filled WHERE target IS NOT NULL))
)
SELECT customer_id, age_filled, (SELECT sum((sixfold < 6 * age_filled)::INTEGER) FROM edges)::INTEGER AS age_bin FROM filled
