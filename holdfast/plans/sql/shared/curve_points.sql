-- Positives and negatives at or above each distinct probability.
SELECT DISTINCT model_name, split, probability AS threshold,
       (sum(y) OVER down)::BIGINT AS tp, (sum(1 - y) OVER down)::BIGINT AS fp,
       nullif(sum(y) OVER whole, 0) AS positives, nullif(sum(1 - y) OVER whole, 0) AS negatives
FROM scored
WINDOW whole AS (PARTITION BY model_name, split), down AS (PARTITION BY model_name, split ORDER BY probability DESC)
