SELECT feature, category,
       (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INTEGER AS sorted_code,
       (row_number() OVER (PARTITION BY feature ORDER BY min(customer_id)) - 1)::INTEGER AS first_seen_code,
       count(*) AS customers
FROM texts WHERE kind IN ('place', 'profile') AND feature <> 'gender' AND target IS NOT NULL AND category IS NOT NULL
GROUP BY feature, category
