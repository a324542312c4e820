WITH binned AS (
    SELECT customer_id, target, measure,
           least(9, (1000 * (x - min(x) OVER m))::BIGINT // greatest((100 * (max(x) OVER m - min(x) OVER m))::BIGINT, 1))::INTEGER AS bin
    FROM measures WHERE x IS NOT NULL AND measure IN ('age', 'cltv', 'monthly_charge', 'tenure_months', 'total_charges')
    WINDOW m AS (PARTITION BY measure)
)
SELECT a.measure AS var_1, b.measure AS var_2, a.bin AS bin_1, b.bin AS bin_2, a.target, count(*) AS customers
FROM binned a JOIN binned b ON a.customer_id = b.customer_id AND a.measure < b.measure GROUP BY ALL
