SELECT contract, count(*) AS customers, sum(target)::BIGINT AS churned, avg(target) AS churn_rate,
       (100 * sum(target) // count(*))::INTEGER AS churn_pct,
       sum(target) / (SELECT nullif(sum(target), 0) FROM labelled) AS churn_share
FROM labelled WHERE contract IS NOT NULL GROUP BY contract
