SELECT feature, category, count(*) AS customers, sum(target)::BIGINT AS churned, avg(target) AS churn_rate,
       100 * sum(target) / sum(count(*)) OVER (PARTITION BY feature) AS churned_pct,
       100 * sum(1 - target) / sum(count(*)) OVER (PARTITION BY feature) AS stayed_pct,
       avg(tenure_months) AS mean_tenure
FROM (
    SELECT feature, target, tenure_months,
           CASE feature WHEN 'offer' THEN plain_offer WHEN 'internet_type' THEN plain_internet_type ELSE category END AS category
    FROM texts JOIN labelled USING (customer_id, target) WHERE kind IN ('flag', 'profile')
)
WHERE category IS NOT NULL GROUP BY feature, category
