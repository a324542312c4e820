WITH classes AS (
    SELECT model_name, split, CASE class WHEN 1 THEN 'churned' ELSE 'stayed' END AS class_name,
           coalesce(avg((y = class)::INTEGER) FILTER (guess = class), 0) AS precision,
           coalesce(avg((guess = class)::INTEGER) FILTER (y = class), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
           count(*) FILTER (y = class) AS support
    FROM (SELECT *, (probability > 0.5)::INTEGER AS guess, unnest([0, 1]) AS class FROM scored)
    GROUP BY model_name, split, class
)
SELECT * FROM classes
UNION ALL SELECT model_name, split, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY model_name, split
UNION ALL SELECT model_name, split, 'weighted', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support)::BIGINT FROM classes GROUP BY model_name, split
