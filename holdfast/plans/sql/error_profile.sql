SELECT *, customers / sum(customers) OVER (PARTITION BY model_name, split, bin) AS share_of_bin,
       customers / sum(customers) OVER (PARTITION BY model_name, split, outcome) AS share_of_outcome
FROM (
    SELECT model_name, split, least(floor(20 * probability), 19)::INTEGER AS bin,
           CASE WHEN (probability > 0.5)::INTEGER = y THEN 'ok' ELSE 'missed' END AS outcome, count(*) AS customers
    FROM scored GROUP BY ALL
)
