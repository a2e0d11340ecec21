-- The stores' feature table, with what the last 30 days of arrivals did to each row.
WITH totals AS (
    SELECT store_id, ts::DATE AS date, round(sum(line_total), 2) AS revenue, sum(quantity) AS units,
        count(DISTINCT [invoice_no]) AS invoices
    FROM clean_transactions
    WHERE loaded_at <= (SELECT max(loaded_at) - INTERVAL 30 DAY FROM invoice_lines)
    GROUP BY ALL
), calendar AS (
    SELECT store_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM totals
    GROUP BY store_id
), series AS (
    SELECT calendar.*, coalesce(revenue, 0) AS revenue, coalesce(units, 0) AS units,
        coalesce(invoices, 0) AS invoices
    FROM calendar
    LEFT JOIN totals
        ON totals.store_id IS NOT DISTINCT FROM calendar.store_id AND totals.date = calendar.date
), earlier AS (
    SELECT store_id, date,
        [
            revenue::DOUBLE, units, invoices, date - min(date) OVER days,
            lag(revenue, 1, 0) OVER days, lag(revenue, 2, 0) OVER days,
            lag(revenue, 3, 0) OVER days, lag(revenue, 7, 0) OVER days,
            avg(revenue) OVER (days ROWS 2 PRECEDING), avg(revenue) OVER (days ROWS 6 PRECEDING)
        ] AS figures
    FROM series
    WINDOW days AS (PARTITION BY store_id ORDER BY date)
)
SELECT merged.*,
    CASE
        WHEN figures IS NULL THEN 'inserted'
        WHEN figures = [
            daily_revenue, daily_quantity, num_transactions, day_index,
            lag_1, lag_2, lag_3, lag_7, rolling_avg_3, rolling_avg_7
        ] THEN 'unchanged'
        ELSE 'updated'
    END AS merge_action
FROM store_daily_features AS merged
LEFT JOIN earlier
    ON earlier.store_id IS NOT DISTINCT FROM merged.store_id AND earlier.date = merged.date
