-- The full view with the target of labelled customers and the two relabelled plan columns.
SELECT *,
       CASE WHEN customer_status = 'Joined' THEN NULL WHEN churn_label = 'Yes' THEN 1 WHEN churn_label = 'No' THEN 0 END AS target,
       CASE WHEN offer = 'None' THEN 'Offer wasn''t made' ELSE offer END AS plain_offer,
       CASE WHEN interntet_service = 'No' THEN 'No internet' ELSE internet_type END AS plain_internet_type
FROM full_view
