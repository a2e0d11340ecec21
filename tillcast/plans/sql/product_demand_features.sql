-- Daily units per product, with lags of up to four weeks and means over earlier days.
WITH totals AS (
    SELECT product_id, ts::DATE AS date, sum(quantity) AS units
    FROM clean_transactions
    GROUP BY ALL
), calendar AS (
    SELECT product_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM totals
    GROUP BY product_id
), series AS (
    SELECT calendar.*, coalesce(units, 0)::BIGINT AS daily_quantity
    FROM calendar
    LEFT JOIN totals
        ON totals.product_id IS NOT DISTINCT FROM calendar.product_id
        AND totals.date = calendar.date
)
SELECT *, (date - min(date) OVER days)::DOUBLE AS day_index,
    month(date)::INT AS month, isodow(date)::INT AS day_of_week,
    lag(daily_quantity::DOUBLE, 1, 0) OVER days AS lag_1,
    lag(daily_quantity::DOUBLE, 7, 0) OVER days AS lag_7,
    lag(daily_quantity::DOUBLE, 14, 0) OVER days AS lag_14,
    lag(daily_quantity::DOUBLE, 28, 0) OVER days AS lag_28,
    coalesce(avg(daily_quantity) OVER (days ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0)
        AS rolling_avg_3,
    coalesce(avg(daily_quantity) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0)
        AS rolling_avg_7
FROM series
WINDOW days AS (PARTITION BY product_id ORDER BY date)
