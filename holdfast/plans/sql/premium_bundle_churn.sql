SELECT add_ons, premium_services, count(*) AS customers, sum(target)::BIGINT AS churned, avg(target) AS churn_rate,
       sum(sum(target)) OVER bundle / sum(count(*)) OVER bundle AS bundle_churn_rate
FROM (
    SELECT target, len([a FOR a IN [online_security, online_backup, device_prot_plan, premium_support] IF a = 'Yes'])::INTEGER AS add_ons,
           (add_ons >= 3)::INTEGER AS premium_services
    FROM labelled
)
GROUP BY add_ons, premium_services WINDOW bundle AS (PARTITION BY premium_services)
