-- Each store's unbroken runs of days without a line.
WITH filled AS (
    SELECT store_id, date,
        date - (row_number() OVER (PARTITION BY store_id ORDER BY date))::INT AS run
    FROM store_daily_series
    WHERE num_transactions = 0
)
SELECT store_id, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS gap_days
FROM filled
GROUP BY store_id, run
