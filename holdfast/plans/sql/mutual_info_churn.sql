SELECT feature, categories, mi, mi_rank FROM information WHERE topic = 'churn'
