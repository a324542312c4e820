-- The distinct valid scores of customers with a known outcome.
SELECT m.*, (churn_label = 'Yes')::INTEGER AS y
FROM (SELECT DISTINCT * FROM model_scores) m JOIN churn_status USING (customer_id)
WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability) AND churn_label IN ('Yes', 'No')
