WITH binned AS (
    SELECT *, coalesce(least(29, (3000 * (x - min(x) OVER m))::BIGINT // greatest((100 * (max(x) OVER m - min(x) OVER m))::BIGINT, 1)), 0) AS bin
    FROM measures WHERE x IS NOT NULL WINDOW m AS (PARTITION BY measure)
)
SELECT measure, bin::INTEGER AS bin, min(x)::DOUBLE AS lowest, max(x)::DOUBLE AS highest, count(*) AS customers,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY measure) AS pct, avg(target) AS churn_rate
FROM binned GROUP BY measure, bin
