WITH entries AS (
    SELECT study_name, score, entry.name AS param_name, entry.value AS x
    FROM (SELECT *, unnest(params) AS entry, generate_subscripts(params, 1) AS position FROM finished_trials)
    WHERE entry.name IS NOT NULL AND NOT isnan(entry.value)
    QUALIFY row_number() OVER (PARTITION BY trial_id, entry.name ORDER BY position) = 1
)
SELECT study_name, param_name, slice_no, min(x) AS lowest, max(x) AS highest, count(*) AS trials,
       avg(score) AS mean_score, max(score) AS best_score
FROM (
    SELECT *, (5 * (rank() OVER (PARTITION BY study_name, param_name ORDER BY x) - 1)
               // count(*) OVER (PARTITION BY study_name, param_name))::INTEGER AS slice_no
    FROM entries
)
GROUP BY ALL
