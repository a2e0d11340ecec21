-- Mean error and RMSE of past forecasts by the days that they looked ahead.
SELECT days_ahead, count(*) AS scored_rows, avg(forecast_error) AS bias,
    sqrt(avg(pow(forecast_error, 2))) AS rmse
FROM past_forecast_errors
GROUP BY days_ahead
