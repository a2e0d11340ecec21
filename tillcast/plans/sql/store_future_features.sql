-- Each store's next 30 days with their model inputs, all history set to zero.
WITH days AS (
    SELECT store_id, min(date) AS first_date, max(date) + unnest(range(1, 31))::INT AS date
    FROM store_daily_totals
    GROUP BY store_id
)
SELECT store_id, date, (date - first_date)::DOUBLE AS day_index,
    month(date)::INT AS month, isodow(date)::INT AS day_of_week,
    0e0 AS lag_1, 0e0 AS lag_2, 0e0 AS lag_3, 0e0 AS lag_7,
    0e0 AS rolling_avg_3, 0e0 AS rolling_avg_7, 0e0 AS prev_revenue
FROM days
