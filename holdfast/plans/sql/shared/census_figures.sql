-- Median and mean income per ZIP code, from the latest sheet's rightmost column.
WITH cells AS (
    SELECT sheet_id, row_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS column_no FROM census_sheet
), amounts AS (
    SELECT *, CASE WHEN regexp_full_match(replace(cell, ',', ''), ' *[0-9]+(\.[0-9]+)? *')
                   THEN try_cast(try_cast(replace(cell, ',', '') AS DECIMAL(38, 20)) AS DECIMAL(10, 2)) END AS amount
    FROM cells
)
SELECT split_part(header.cell, ' ', 2) AS zip_code, medians.amount AS median_income, means.amount AS mean_income
FROM cells header
LEFT JOIN amounts medians ON medians.sheet_id = header.sheet_id AND medians.column_no = header.column_no AND medians.row_no = 13
LEFT JOIN amounts means ON means.sheet_id = header.sheet_id AND means.column_no = header.column_no AND means.row_no = 14
WHERE header.row_no = -1 AND NOT contains(header.cell, 'Unnamed') AND regexp_full_match(zip_code, '[0-9]{5}')
QUALIFY row_number() OVER (PARTITION BY zip_code ORDER BY header.sheet_id DESC, header.column_no DESC) = 1
