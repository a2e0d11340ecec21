-- Actual and predicted revenue in long form.
SELECT upload_id, store_id, date, 'daily_revenue' AS series, daily_revenue AS revenue
FROM actual_vs_predicted
UNION ALL
SELECT upload_id, store_id, date, 'prediction', prediction
FROM actual_vs_predicted
