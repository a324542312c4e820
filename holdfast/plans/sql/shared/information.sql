-- Each candidate feature's mutual information with churn, and with age among the customers who have one.
WITH studied AS (
    SELECT customer_id, 'churn' AS topic FROM labelled UNION ALL SELECT customer_id, 'age' FROM labelled WHERE age IS NOT NULL
), numbers AS (
    SELECT * FROM measures JOIN studied USING (customer_id) WHERE measure <> 'satisfaction_score'
), edges AS (
    SELECT topic, measure, [sorted[1 + k * (len(sorted) - 1) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT topic, measure, list(x ORDER BY x) AS sorted FROM numbers WHERE x IS NOT NULL GROUP BY ALL)
), categories AS (
    SELECT topic, customer_id, target, measure AS feature,
           CASE WHEN x IS NOT NULL THEN len([edge FOR edge IN edges IF edge < x])::VARCHAR END AS category
    FROM numbers LEFT JOIN edges USING (topic, measure)
    UNION ALL
    SELECT topic, customer_id, target, feature, category FROM texts JOIN studied USING (customer_id) WHERE kind IN ('flag', 'profile')
), cells AS (
    SELECT c.topic, c.feature, c.category, CASE c.topic WHEN 'age' THEN ages.category ELSE c.target::VARCHAR END AS class, count(*) AS n
    FROM categories c JOIN categories ages ON ages.topic = c.topic AND ages.customer_id = c.customer_id AND ages.feature = 'age'
    WHERE c.feature <> c.topic
    GROUP BY ALL
), shares AS (
    SELECT topic, feature, category,
           n / sum(n) OVER (PARTITION BY topic, feature) AS joint,
           sum(n) OVER (PARTITION BY topic, feature, category) / sum(n) OVER (PARTITION BY topic, feature) AS of_category,
           sum(n) OVER (PARTITION BY topic, feature, class) / sum(n) OVER (PARTITION BY topic, feature) AS of_class
    FROM cells
)
SELECT topic, feature, count(DISTINCT [category]) AS categories, sum(joint * ln(joint / of_category / of_class)) AS mi,
       row_number() OVER (PARTITION BY topic ORDER BY round(mi, 9) DESC, feature)::INTEGER AS mi_rank
FROM shares GROUP BY topic, feature
