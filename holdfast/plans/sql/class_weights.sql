SELECT target, count(*) AS customers, (p + n) / (2 * count(*)) AS class_weight,
       CASE WHEN p * n > 0 THEN ln(p / n) END AS prior_log_odds, CASE WHEN p * n > 0 THEN n / p END AS positive_ratio
FROM (SELECT target, sum(target) OVER () AS p, sum(1 - target) OVER () AS n FROM labelled) GROUP BY target, p, n
