SELECT * FROM customers WHERE target IS NOT NULL
