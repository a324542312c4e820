WITH long AS (
    SELECT * FROM (SELECT customer_id, target, COLUMNS('^(n_refferals|tenure_months|avg_.*|monthly_charge|total_.*)$')::DOUBLE FROM customers)
    UNPIVOT INCLUDE NULLS (x FOR measure IN (COLUMNS(* EXCLUDE (customer_id, target))))
), fitted AS (
    SELECT measure, avg(x) AS mean, CASE WHEN min(x) < max(x) THEN stddev_pop(x) ELSE 1 END AS deviation
    FROM long WHERE target IS NOT NULL GROUP BY measure
)
SELECT * FROM (SELECT customer_id, measure, (x - mean) / deviation AS z FROM long LEFT JOIN fitted USING (measure))
PIVOT (max(z) FOR measure IN ('n_refferals', 'tenure_months', 'avg_monthly_gb_download', 'monthly_charge', 'total_charges',
                              'total_refunds', 'total_extra_data_charges', 'total_long_dist_charges', 'total_revenue'))
