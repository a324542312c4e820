SELECT customer_id, gender, age, country, state, city, zip_code, zip_population AS population, tenure_months, offer, contract,
       monthly_charge, total_revenue, satisfaction_score, cltv, churn_label, churn_reason
FROM full_view
