-- Each store's monthly revenue beside the month before and the same month a year earlier.
WITH months AS (
    SELECT store_id, date_trunc('month', date)::DATE AS month_start, count(*)::INT AS day_count,
        sum(daily_revenue::DECIMAL(38, 2))::DOUBLE AS revenue
    FROM store_daily_series
    GROUP BY ALL
)
SELECT *, lag(revenue) OVER store AS prev_revenue, lag(revenue, 12) OVER store AS year_ago_revenue,
    coalesce(revenue > lag(revenue) OVER store, false)::DOUBLE AS growth
FROM months
WINDOW store AS (PARTITION BY store_id ORDER BY month_start)
