SELECT feature, mi, mi_rank FROM information WHERE topic = 'age' AND mi_rank <= 15
