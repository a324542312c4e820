-- Pearson's r for every ordered pair of the measures, the coded flags and the target.
WITH numbers AS (
    SELECT customer_id, measure AS name, x::DOUBLE AS x, false AS is_flag FROM measures
    UNION ALL SELECT customer_id, 'target', target, false FROM labelled
    UNION ALL SELECT customer_id, feature, CASE category WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END, true
              FROM texts WHERE kind = 'flag' AND target IS NOT NULL
)
SELECT a.name AS var_1, b.name AS var_2, a.is_flag OR b.is_flag AS has_flag, count(a.x + b.x) AS n,
       nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS r
FROM numbers a JOIN numbers b USING (customer_id)
GROUP BY ALL
