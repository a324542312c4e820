SELECT file_id, line_no, target_table, f[1] AS row_key,
       coalesce(fault, CASE row_number() OVER same_key WHEN 1 THEN 'loaded' ELSE 'duplicate_key' END) AS verdict
FROM checked_lines
WINDOW same_key AS (
    PARTITION BY target_table, fault, CASE target_table WHEN 'population' THEN try_cast(f[1] AS BIGINT)::VARCHAR ELSE f[1] END
    ORDER BY file_id, line_no)
