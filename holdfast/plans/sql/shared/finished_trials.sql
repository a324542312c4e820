SELECT * FROM tuning_trials WHERE state = 'COMPLETE' AND NOT isnan(score)
