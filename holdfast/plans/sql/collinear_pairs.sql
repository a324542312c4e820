SELECT var_1, var_2, var_1 || '-' || var_2 AS pair_id, n, r FROM correlations
WHERE var_1 < var_2 AND abs(r) > 0.9 AND 'target' NOT IN (var_1, var_2)
