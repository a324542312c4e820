-- The delivered lines with their first fault, and with empty fields as null.
SELECT file_id, line_no, target_table, sent_at, [nullif(field, '') FOR field IN fields] AS f,
       CASE WHEN fields IS NULL THEN 'shape' WHEN misfits > 0 THEN 'type' WHEN fields[1] = '' THEN 'null_key' END AS fault
FROM delivered_lines
LEFT JOIN (SELECT file_id, line_no, count(problem) AS misfits FROM delivered_fields GROUP BY ALL) USING (file_id, line_no)
