SELECT make_timestamp(epoch_us(scored_at))::DATE AS score_date, model_name,
       CASE WHEN NOT coalesce(probability BETWEEN 0 AND 1 AND NOT isnan(probability), false) THEN 'invalid'
            WHEN probability > 0.7 THEN 'offer' WHEN probability >= 0.4 THEN 'review' ELSE 'none' END AS tier,
       count(*) AS customers, avg(probability) FILTER (probability BETWEEN 0 AND 1 AND NOT isnan(probability)) AS mean_probability
FROM (SELECT DISTINCT * FROM model_scores) GROUP BY ALL
