SELECT customer_id, neighbors AS neighbors_within_10km FROM demographics LEFT JOIN neighbor_counts USING (customer_id)
