-- The distinct lines after the headers. Fields are null unless the line is one record of its table's width.
SELECT * EXCLUDE (cells, width),
       CASE WHEN array_to_string(cells, ',') = line AND len(cells) = width
            THEN [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END FOR cell IN cells] END AS fields
FROM (SELECT DISTINCT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS cells FROM import_lines WHERE line_no > 0)
LEFT JOIN (SELECT target_table, count(*) AS width FROM declared_columns GROUP BY ALL) USING (target_table)
