WITH sets AS (
    SELECT CASE WHEN origin = 'observed' THEN income END AS observed, CASE WHEN origin <> 'observed' THEN income END AS imputed,
           income AS completed, coalesce(observed, median(observed) OVER ()) AS median_filled
    FROM filled_incomes WHERE target IS NOT NULL
)
SELECT value_set, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
       quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM sets UNPIVOT INCLUDE NULLS (x FOR value_set IN (COLUMNS(*))) GROUP BY value_set
