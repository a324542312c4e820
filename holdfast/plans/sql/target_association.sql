SELECT var_1 AS feature, n, r, row_number() OVER (ORDER BY round(abs(r), 9) DESC NULLS LAST, var_1)::INTEGER AS strength_rank,
       coalesce(abs(r) < 0.1, true) AS is_weak
FROM correlations WHERE var_2 = 'target' AND var_1 <> 'target'
