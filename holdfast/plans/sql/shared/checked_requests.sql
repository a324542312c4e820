-- The distinct scoring rows with their parsed coordinates and whether they are fit for the model.
SELECT r.*, north.ticks / 1e5 AS lat, east.ticks / 1e5 AS lon,
       coalesce(
           len([flag FOR flag IN [senior, married, dependents, reffered_friend, phone_service, multiple_lines, interntet_service,
                                  online_security, online_backup, device_prot_plan, premium_support, streaming_tv, streaming_movies,
                                  streaming_music, unlimited_data, paperless_billing] IF flag IN ('Yes', 'No')]) = 16
           AND contract IN ('Month-to-Month', 'One Year', 'Two Year')
           AND len([cell FOR cell IN [age, number_of_dependents, zip_population, median_income, n_refferals, tenure_months,
                                      avg_monthly_gb_download, monthly_charge, total_charges, total_refunds, total_extra_data_charges,
                                      total_long_dist_charges, total_revenue, satisfaction_score, cltv]
                    IF NOT regexp_full_match(cell, ' *-?[0-9]+(\.[0-9]+)? *')]) = 0
           AND (latitude IS NULL OR north.size <= 90)
           AND (longitude IS NULL OR east.size <= 180), false) AS has_valid_inputs
FROM (SELECT DISTINCT * FROM scoring_rows) r
LEFT JOIN written_degrees north ON north.written = latitude
LEFT JOIN written_degrees east ON east.written = longitude
