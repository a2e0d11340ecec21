-- The error of every finite uploaded forecast that looked at least one day ahead.
SELECT (sales_date - uploaded_at::DATE)::INT AS days_ahead,
    prediction - daily_revenue AS forecast_error
FROM forecast_uploads AS uploads
JOIN store_daily_series AS series ON series.store_id = uploads.store_id AND date = sales_date
WHERE upload_kind = 'future' AND isfinite(prediction) AND sales_date > uploaded_at::DATE
