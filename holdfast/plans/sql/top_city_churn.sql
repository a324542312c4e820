SELECT CASE WHEN city IN (SELECT city FROM labelled WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 10)
            THEN city ELSE 'Other' END AS city_group,
       count(DISTINCT city) AS cities, count(*) AS customers, sum(target)::BIGINT AS churned, avg(target) AS churn_rate
FROM labelled GROUP BY city_group
