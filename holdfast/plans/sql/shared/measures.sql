-- One row per labelled customer and numeric measure, nulls included.
SELECT * FROM (
    SELECT customer_id, target, plain_offer,
           COLUMNS('^(age|number_of_dependents|n_refferals|tenure_months|avg_.*|monthly_charge|total_.*|satisfaction_score|cltv)$')::DECIMAL(18, 2)
    FROM labelled
) UNPIVOT INCLUDE NULLS (x FOR measure IN (COLUMNS(* EXCLUDE (customer_id, target, plain_offer))))
