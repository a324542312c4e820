WITH ranked AS (
    SELECT *, least(greatest(probability, 1e-7), 1 - 1e-7) AS clipped, (probability > 0.5)::INTEGER AS guess,
           rank() OVER (PARTITION BY model_name, split ORDER BY probability)
           + (count(*) OVER (PARTITION BY model_name, split, probability) - 1) / 2 AS mid_rank
    FROM scored
), metrics AS (
    SELECT model_name, split, count(*) AS customers, sum(y)::BIGINT AS churned,
           (sum(y * mid_rank) - churned * (churned + 1) / 2) / nullif(churned * (count(*) - churned), 0) AS auc,
           avg(-ln(CASE y WHEN 1 THEN clipped ELSE 1 - clipped END)) AS log_loss, avg(pow(probability - y, 2)) AS brier,
           avg((guess = y)::INTEGER) AS accuracy, coalesce(2 * sum(guess * y) / nullif(sum(guess + y), 0), 0) AS f1
    FROM ranked GROUP BY model_name, split
)
SELECT *, row_number() OVER (PARTITION BY split ORDER BY round(auc, 9) DESC NULLS LAST, model_name)::INTEGER AS auc_rank FROM metrics
