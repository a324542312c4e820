SELECT *, row_number() OVER (PARTITION BY model_name, tier ORDER BY probability DESC, customer_id) AS priority,
       count(*) OVER (PARTITION BY model_name, tier) AS tier_size
FROM (
    SELECT DISTINCT model_name, customer_id, probability,
           CASE WHEN probability > 0.7 THEN 'offer' WHEN probability >= 0.4 THEN 'review' ELSE 'none' END AS tier
    FROM model_scores WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability)
)
