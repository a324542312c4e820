SELECT bin, min(x) AS lowest, max(x) AS highest, count(*) AS customers, sum(target)::BIGINT AS churned, avg(target) AS churn_rate,
       any_value(middle) AS median_neighbors
FROM (
    SELECT *, least(29, 30 * (x - min(x) OVER ()) // greatest(max(x) OVER () - min(x) OVER (), 1))::INTEGER AS bin, median(x) OVER () AS middle
    FROM (SELECT target, neighbors AS x FROM neighbor_counts WHERE target IS NOT NULL)
)
GROUP BY bin
