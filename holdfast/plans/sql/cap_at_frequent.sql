WITH caps AS (
    SELECT max(x) FILTER (measure = 'number_of_dependents')::INTEGER AS most_dependents,
           max(x) FILTER (measure = 'n_refferals')::INTEGER AS most_referrals,
           max(x) FILTER (measure = 'avg_monthly_gb_download')::INTEGER AS most_gigabytes
    FROM (SELECT measure, x FROM measures GROUP BY ALL HAVING count(*) > 20)
)
SELECT customer_id,
       CASE WHEN number_of_dependents > most_dependents THEN most_dependents ELSE number_of_dependents END AS number_of_dependents,
       CASE WHEN n_refferals > most_referrals THEN most_referrals ELSE n_refferals END AS n_refferals,
       CASE WHEN avg_monthly_gb_download > most_gigabytes THEN most_gigabytes ELSE avg_monthly_gb_download END AS avg_monthly_gb_download
FROM customers, caps
