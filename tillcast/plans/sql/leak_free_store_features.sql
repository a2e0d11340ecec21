-- The stores' training table with means over earlier days only.
SELECT * REPLACE (
    coalesce(avg(daily_revenue::DECIMAL(38, 2))
        OVER (days ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) AS rolling_avg_3,
    coalesce(avg(daily_revenue::DECIMAL(38, 2))
        OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS rolling_avg_7
)
FROM store_training_table
WINDOW days AS (PARTITION BY store_id ORDER BY date)
