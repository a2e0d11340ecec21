-- A gap-free daily series for each pair of store territory and product category.
WITH totals AS (
    SELECT territory, category, ts::DATE AS date, round(sum(line_total), 2) AS revenue,
        sum(quantity) AS units, count(DISTINCT [invoice_no]) AS invoices
    FROM clean_transactions
    LEFT JOIN stores USING (store_id)
    LEFT JOIN products USING (product_id)
    GROUP BY ALL
), calendar AS (
    SELECT territory, category,
        unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM totals
    GROUP BY territory, category
)
SELECT calendar.*, coalesce(revenue, 0)::DOUBLE AS daily_revenue,
    coalesce(units, 0)::BIGINT AS daily_quantity, coalesce(invoices, 0) AS num_transactions
FROM calendar
LEFT JOIN totals
    ON totals.territory IS NOT DISTINCT FROM calendar.territory
    AND totals.category IS NOT DISTINCT FROM calendar.category
    AND totals.date = calendar.date
