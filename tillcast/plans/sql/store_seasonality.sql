-- Each store's mean revenue by weekday and by month, and its ratio to the store's mean.
WITH days AS (
    SELECT *, avg(daily_revenue::DECIMAL(38, 2)) OVER (PARTITION BY store_id) AS store_mean
    FROM store_daily_series
), slots AS (
    SELECT *, 'day_of_week' AS cycle, isodow(date)::INT AS slot FROM days
    UNION ALL
    SELECT *, 'month', month(date)::INT FROM days
)
SELECT store_id, cycle, slot, count(*) AS day_count, avg(daily_revenue) AS mean_revenue,
    avg(daily_revenue) / nullif(store_mean, 0) AS seasonal_index
FROM slots
GROUP BY store_id, cycle, slot, store_mean
