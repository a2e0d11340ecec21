-- Exact lines and invoices per month, by category and overall: what the sketches estimate.
WITH lines AS (
    SELECT category, date_trunc('month', ts)::DATE AS month_start, invoice_no
    FROM clean_transactions
    LEFT JOIN products USING (product_id)
)
SELECT if(grouping(category) = 1, 'all', 'category') AS scope, category, month_start,
    count(*) AS line_count, count(DISTINCT [invoice_no]) AS num_transactions
FROM lines
GROUP BY GROUPING SETS ((category, month_start), (month_start))
