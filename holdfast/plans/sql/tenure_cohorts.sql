SELECT CASE WHEN tenure_months <= 6 THEN 'new' ELSE 'established' END AS cohort, measure,
       count(*) AS customers, avg(target) AS churn_rate, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
       quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM (SELECT customer_id, measure, x::DOUBLE AS x FROM measures) JOIN labelled USING (customer_id)
WHERE tenure_months IS NOT NULL AND measure IN ('age', 'monthly_charge')
GROUP BY ALL
