-- The chain's revenue, units and invoices on every calendar day.
WITH totals AS (
    SELECT ts::DATE AS date, round(sum(line_total), 2) AS revenue, sum(quantity) AS units,
        count(DISTINCT [invoice_no]) AS invoices
    FROM clean_transactions
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM totals
)
SELECT date, coalesce(revenue, 0)::DOUBLE AS daily_revenue,
    coalesce(units, 0)::BIGINT AS daily_quantity, coalesce(invoices, 0) AS num_transactions
FROM calendar
LEFT JOIN totals USING (date)
