SELECT target_table, column_name, count(file_id) AS filled,
       count(*) FILTER (problem = 'too_long') AS too_long,
       count(*) FILTER (problem = 'not_a_number') AS not_a_number,
       count(*) FILTER (problem = 'out_of_range') AS out_of_range
FROM declared_columns LEFT JOIN delivered_fields USING (target_table, column_name)
GROUP BY ALL
