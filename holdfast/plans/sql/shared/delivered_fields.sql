-- The non-empty fields of well-formed lines, each with its problem if it has one.
SELECT file_id, line_no, target_table, column_name,
       CASE WHEN data_type = 'VARCHAR' THEN CASE WHEN length(field) > max_length THEN 'too_long' END
            WHEN NOT regexp_full_match(field, ' *-?[0-9]+(\.[0-9]+)? *') THEN 'not_a_number'
            WHEN data_type LIKE 'DECIMAL%'
                THEN CASE WHEN coalesce(abs(try_cast(field AS DECIMAL(38, 20))) >= 99999999.995, true) THEN 'out_of_range' END
            WHEN contains(field, '.') THEN 'not_a_number'
            WHEN try_cast(field AS BIGINT) IS NULL OR (data_type = 'INTEGER' AND try_cast(field AS INTEGER) IS NULL) THEN 'out_of_range'
       END AS problem
FROM (SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS position FROM delivered_lines)
JOIN declared_columns USING (target_table, position)
WHERE field <> ''
