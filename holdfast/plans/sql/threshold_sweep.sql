WITH weighted AS (
    SELECT *, coalesce((SELECT [p.value FOR p IN params IF p.name = 'scale_pos_weight'][1] FROM finished_trials
                        WHERE study_name = 'boosted_main' ORDER BY score DESC, trial_id LIMIT 1), 1) AS weight,
           unnest(range(100))::INTEGER AS step
    FROM scored
), counts AS (
    SELECT model_name, split, step, threshold, sum(weight * y * guess) AS tp, sum((1 - y) * guess) AS fp,
           sum((1 - y) * (1 - guess)) AS tn, sum(weight * y * (1 - guess)) AS fn,
           list_avg([avg(guess) FILTER (y = 1), avg(1 - guess) FILTER (y = 0)]) AS balanced_accuracy
    FROM (SELECT *, round(0.4::DOUBLE + 0.3::DOUBLE * step / 99, 10) AS threshold, (probability > threshold)::INTEGER AS guess FROM weighted)
    GROUP BY model_name, split, step, threshold
)
SELECT model_name, split, step, threshold, balanced_accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       row_number() OVER (PARTITION BY model_name, split ORDER BY round(balanced_accuracy, 12) DESC, step) <= 5 AS is_top_five
FROM counts
