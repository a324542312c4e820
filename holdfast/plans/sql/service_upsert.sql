WITH winners AS (
    SELECT f FROM checked_lines
    WHERE target_table = 'churn_service' AND fault IS NULL
      AND f[1] IN (SELECT customer_id FROM demographics
                   UNION SELECT f[1] FROM checked_lines WHERE target_table = 'demographics' AND fault IS NULL)
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY sent_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT *, 'kept' AS change_kind FROM churn_service WHERE customer_id NOT IN (SELECT f[1] FROM winners)
UNION ALL
SELECT f[1], f[2], f[3], f[4], f[5]::INTEGER, f[6]::INTEGER, f[7], f[8], f[9], f[10], f[11], f[12]::INTEGER,
       f[13], f[14], f[15], f[16], f[17], f[18], f[19], f[20], f[21], f[22], f[23],
       f[24]::DECIMAL(10, 2), f[25]::DECIMAL(10, 2), f[26]::DECIMAL(10, 2),
       f[27]::DECIMAL(10, 2), f[28]::DECIMAL(10, 2), f[29]::DECIMAL(10, 2),
       CASE WHEN f[1] IN (SELECT customer_id FROM churn_service) THEN 'replaced' ELSE 'inserted' END
FROM winners
