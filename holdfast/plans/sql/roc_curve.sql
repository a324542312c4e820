SELECT model_name, split, threshold, tp, fp, tp / positives AS tpr, fp / negatives AS fpr FROM curve_points
