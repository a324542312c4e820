WITH charges AS (
    SELECT plain_internet_type AS internet_type, target, (100 * monthly_charge)::BIGINT AS x FROM labelled
    WHERE plain_internet_type IS NOT NULL AND monthly_charge IS NOT NULL
)
SELECT bin, internet_type, count(*) AS customers, count(*) / sum(count(*)) OVER (PARTITION BY bin) AS share, avg(target) AS churn_rate
FROM (SELECT *, least(29, 30 * (x - min(x) OVER ()) // greatest(max(x) OVER () - min(x) OVER (), 1))::INTEGER AS bin FROM charges)
GROUP BY bin, internet_type
