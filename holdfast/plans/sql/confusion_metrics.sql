SELECT *, (tp + tn) / (tp + fp + tn + fn) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (
    SELECT model_name, split, threshold_pct,
           count(*) FILTER (flagged AND y = 1) AS tp, count(*) FILTER (flagged AND y = 0) AS fp,
           count(*) FILTER (NOT flagged AND y = 0) AS tn, count(*) FILTER (NOT flagged AND y = 1) AS fn
    FROM (SELECT *, probability > threshold_pct / 100 AS flagged FROM (SELECT *, unnest([40, 50, 60]) AS threshold_pct FROM scored))
    GROUP BY ALL
)
