-- Every coordinate text that is a plain decimal, with its size and its value in 1e-5 degrees, rounded half to even.
SELECT written, size,
       (CASE WHEN contains(written, '-') THEN -1 ELSE 1 END
        * (whole + CASE WHEN rest > '5' OR (rest = '5' AND whole % 2 = 1) THEN 1 ELSE 0 END))::BIGINT AS ticks
FROM (
    SELECT written,
           trim(written, ' -') AS digits,
           try_cast(digits AS DECIMAL(38, 30)) AS size,
           try_cast(split_part(digits, '.', 1) || rpad(split_part(digits, '.', 2), 5, '0') AS INTEGER) AS whole,
           rtrim(substr(split_part(digits, '.', 2), 6), '0') AS rest
    FROM (SELECT unnest(string_split(lat_long, ',')) AS written FROM customer_location
          UNION SELECT unnest([latitude, longitude]) FROM scoring_rows)
    WHERE regexp_full_match(written, ' *-?[0-9]+(\.[0-9]+)? *')
)
