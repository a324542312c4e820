SELECT customer_id, income AS median_income, origin FROM filled_incomes
