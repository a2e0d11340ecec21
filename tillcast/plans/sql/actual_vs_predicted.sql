-- Uploaded hold-out predictions beside the revenue that each store really made.
SELECT upload_id, uploads.store_id, date, daily_revenue,
    if(isnan(prediction), NULL, prediction) AS prediction
FROM forecast_uploads AS uploads
JOIN store_daily_series AS series ON series.store_id = uploads.store_id AND date = sales_date
WHERE upload_kind = 'holdout'
