-- Each store's gap-free daily series over the invoice lines, order exports and till rolls.
WITH lines AS (
    SELECT 1 AS feed, store_id, ts, invoice_no, quantity, line_total FROM clean_transactions
    UNION ALL
    SELECT 2, store_id, ts, invoice_no, quantity, line_total FROM clean_by_column_name
    UNION ALL
    SELECT 3, store_id, ts, invoice_no, quantity, line_total FROM clean_by_column_type
), totals AS (
    SELECT store_id, ts::DATE AS date, round(sum(line_total), 2) AS revenue, sum(quantity) AS units,
        count(DISTINCT (feed, invoice_no)) AS invoices, count(DISTINCT feed) AS feeds
    FROM lines
    GROUP BY ALL
), calendar AS (
    SELECT store_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM totals
    GROUP BY store_id
)
SELECT calendar.*, coalesce(revenue, 0)::DOUBLE AS daily_revenue,
    coalesce(units, 0)::BIGINT AS daily_quantity, coalesce(invoices, 0) AS num_transactions,
    coalesce(feeds, 0)::INT AS feeds
FROM calendar
LEFT JOIN totals
    ON totals.store_id IS NOT DISTINCT FROM calendar.store_id AND totals.date = calendar.date
