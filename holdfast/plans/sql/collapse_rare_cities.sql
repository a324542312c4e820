SELECT customer_id, category AS city FROM encoder_inputs WHERE feature = 'city'
