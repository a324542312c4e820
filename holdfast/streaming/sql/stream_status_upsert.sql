WITH winners AS (
    SELECT f, file_id, line_no FROM checked_lines WHERE target_table = 'churn_status' AND fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY sent_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT *, NULL::BIGINT AS file_id, NULL::INTEGER AS line_no FROM churn_status WHERE customer_id NOT IN (SELECT f[1] FROM winners)
UNION ALL
SELECT f[1], f[2], f[3], f[4]::INTEGER, f[5], f[6], f[7]::INTEGER, f[8]::INTEGER, f[9], f[10], file_id, line_no FROM winners
