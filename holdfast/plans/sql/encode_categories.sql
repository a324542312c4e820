WITH codes AS (
    SELECT customer_id,
           list_position(['No', 'Yes'], COLUMNS([
               'senior', 'married', 'dependents', 'reffered_friend', 'phone_service', 'multiple_lines', 'interntet_service',
               'online_security', 'online_backup', 'device_prot_plan', 'premium_support', 'streaming_tv', 'streaming_movies',
               'streaming_music', 'unlimited_data', 'paperless_billing'])) - 1,
           list_position(['Month-to-Month', 'One Year', 'Two Year'], contract) - 1 AS contract,
           coalesce(payment_method = 'Bank Withdrawal', false)::INTEGER AS payment_method_bank_withdrawal,
           coalesce(payment_method = 'Credit Card', false)::INTEGER AS payment_method_credit_card,
           coalesce(payment_method = 'Mailed Check', false)::INTEGER AS payment_method_mailed_check
    FROM full_view
)
SELECT *, (20 - list_count(list_value(*COLUMNS(* EXCLUDE (customer_id)))))::INTEGER AS unknown_count FROM codes
