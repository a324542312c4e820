SELECT customer_id, request_id, line_no, sent_at, zip_code, contract, tenure_months, monthly_charge,
       count(*) OVER (PARTITION BY customer_id) AS times_sent, min(sent_at) OVER (PARTITION BY customer_id) AS first_sent_at
FROM (SELECT DISTINCT * FROM scoring_rows WHERE customer_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sent_at DESC, request_id DESC, line_no DESC) = 1
