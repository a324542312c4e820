SELECT floor(north / 10000)::INTEGER AS lat_cell, floor(east / 10000)::INTEGER AS lon_cell, count(*) AS customers,
       sum(target)::BIGINT AS churned, avg(target) AS churn_rate, count(*) - count(median_income) AS missing_income
FROM labelled JOIN positions USING (customer_id) GROUP BY ALL
