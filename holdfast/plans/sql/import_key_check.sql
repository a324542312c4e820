SELECT target_table, fields[1] AS row_key, CASE row_key WHEN '' THEN 'null_key' ELSE 'duplicate_key' END AS problem,
       count(*) AS line_count, count(DISTINCT file_id) AS file_count, count(DISTINCT line) AS version_count,
       min(file_id) AS first_file_id
FROM delivered_lines WHERE fields IS NOT NULL
GROUP BY target_table, row_key HAVING row_key = '' OR count(*) > 1
