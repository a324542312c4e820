SELECT request_id, min(sent_at) AS sent_at, count(*) AS line_count, count(*) FILTER (NOT has_valid_inputs) AS invalid_count,
       min(line_no) FILTER (NOT has_valid_inputs) AS first_invalid_line,
       CASE WHEN bool_and(has_valid_inputs) THEN 'accepted' ELSE 'rejected' END AS verdict
FROM checked_requests GROUP BY request_id
