SELECT trial_id, study_name, row_number() OVER in_turn AS trial_no, score, max(score) OVER in_turn AS best_so_far,
       cume_dist() OVER (PARTITION BY study_name ORDER BY score) AS share_at_or_below,
       row_number() OVER (PARTITION BY study_name ORDER BY score DESC, trial_id) = 1 AS is_best
FROM finished_trials WINDOW in_turn AS (PARTITION BY study_name ORDER BY trial_id)
