SELECT feature AS column_name, category, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share,
       row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category)::INTEGER AS frequency_rank
FROM texts WHERE category IS NOT NULL GROUP BY feature, category
