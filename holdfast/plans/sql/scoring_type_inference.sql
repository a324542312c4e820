WITH cells AS (
    SELECT request_id, column_name, nullif(trim(cell, ' '), '') AS cell
    FROM scoring_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (request_id, line_no, sent_at))))
), guesses AS (
    SELECT request_id, column_name,
           CASE WHEN count(cell) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) THEN 'integer'
                WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
                ELSE 'text' END AS inferred_type
    FROM cells GROUP BY request_id, column_name
)
SELECT column_name, inferred_type, count(*) AS requests, min(request_id) AS first_request_id,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, inferred_type) = 1 AS is_usual
FROM guesses GROUP BY column_name, inferred_type
