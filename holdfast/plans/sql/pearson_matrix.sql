SELECT var_1, var_2, n, r FROM correlations WHERE NOT has_flag
