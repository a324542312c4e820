SELECT model_name, contract, CASE WHEN tenure_months <= 6 THEN 'new' ELSE 'established' END AS cohort, count(*) AS customers,
       count(*) FILTER ((probability > 0.5)::INTEGER <> y) AS missed, avg(y) AS churn_rate, avg(probability) AS mean_probability,
       quantile_cont(probability, 0.25) AS q1, median(probability) AS median, quantile_cont(probability, 0.75) AS q3
FROM scored JOIN churn_service USING (customer_id)
WHERE contract IS NOT NULL AND tenure_months IS NOT NULL
GROUP BY ALL
