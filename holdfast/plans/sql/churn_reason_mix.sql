SELECT cohort, churn_category, count(*) AS churners, 100 * count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS pct
FROM (SELECT *, CASE contract WHEN 'Month-to-Month' THEN 'monthly' ELSE 'longer' END AS cohort FROM labelled)
WHERE target = 1 AND churn_category IN ('Competitor', 'Dissatisfaction', 'Attitude', 'Price', 'Other')
GROUP BY cohort, churn_category
