SELECT * EXCLUDE (rise), sum(precision * rise) OVER (PARTITION BY model_name, split) AS average_precision
FROM (
    SELECT model_name, split, threshold, tp + fp AS flagged, tp / flagged AS precision, tp / positives AS recall,
           recall - lag(recall, 1, 0) OVER (PARTITION BY model_name, split ORDER BY threshold DESC) AS rise
    FROM curve_points
)
