-- The store-days with lines that repeat another in everything but their arrival.
WITH marked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY invoice_no, ts, quantity, unit_price, store_id, product_id,
                description, customer_id
        ) > 1 AS is_surplus
    FROM clean_transactions
)
SELECT store_id, ts::DATE AS date, count(*) AS line_count, sum(line_total) AS revenue,
    count(*) FILTER (is_surplus) AS surplus_lines,
    sum(line_total) FILTER (is_surplus) AS surplus_revenue
FROM marked
GROUP BY ALL
HAVING bool_or(is_surplus)
