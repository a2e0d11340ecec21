-- The latest forecasts beside the revenue of the days that have a line.
SELECT store_id, date, upload_id, prediction, daily_revenue,
    prediction - daily_revenue AS forecast_error
FROM latest_forecasts
LEFT JOIN store_daily_totals USING (store_id, date)
