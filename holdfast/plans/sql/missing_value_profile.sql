WITH cells AS (
    SELECT *, column_name IN (SELECT column_name FROM declared_columns WHERE max_length IS NULL) OR column_name = 'zip_population' AS is_number
    FROM (SELECT COLUMNS(*)::VARCHAR FROM full_view) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) AS row_count, count(*) - count(cell) AS null_count, 100 * null_count / row_count AS null_pct,
       count(*) FILTER (regexp_full_match(cell, '[\pZ\t-\r\x85]*')) AS blank_count,
       count(*) FILTER (cell IN ('-', '.', '?', 'None', 'Unknown', 'N/A')) AS placeholder_count,
       count(*) FILTER (is_number AND try_cast(cell AS DOUBLE) < 0) AS negative_count,
       row_number() OVER (ORDER BY null_count DESC, column_name)::INTEGER AS worst_rank
FROM cells GROUP BY column_name
