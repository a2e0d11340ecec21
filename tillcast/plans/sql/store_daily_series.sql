-- Each store's revenue, units and invoices on every day from its first to its last.
WITH calendar AS (
    SELECT store_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM store_daily_totals
    GROUP BY store_id
)
SELECT calendar.*, coalesce(daily_revenue, 0) AS daily_revenue,
    coalesce(daily_quantity, 0) AS daily_quantity, coalesce(num_transactions, 0) AS num_transactions
FROM calendar
LEFT JOIN store_daily_totals AS totals
    ON totals.store_id IS NOT DISTINCT FROM calendar.store_id AND totals.date = calendar.date
