-- The chain's daily series with calendar, lag and rolling features.
SELECT *, (date - min(date) OVER days)::DOUBLE AS day_index,
    month(date)::INT AS month, isodow(date)::INT AS day_of_week,
    lag(daily_revenue, 1, 0) OVER days AS lag_1,
    lag(daily_revenue, 2, 0) OVER days AS lag_2,
    lag(daily_revenue, 3, 0) OVER days AS lag_3,
    lag(daily_revenue, 7, 0) OVER days AS lag_7,
    avg(daily_revenue::DECIMAL(38, 2)) OVER (days ROWS 2 PRECEDING) AS rolling_avg_3,
    avg(daily_revenue::DECIMAL(38, 2)) OVER (days ROWS 6 PRECEDING) AS rolling_avg_7
FROM daily_series
WINDOW days AS (ORDER BY date)
