-- The order feed as transactions.
WITH readings AS (
    SELECT *,
        coalesce(try_cast(trunc(qty) AS BIGINT), 0) AS quantity,
        coalesce(try_cast(price::VARCHAR AS DECIMAL(18, 4)), 0) AS unit_price
    FROM order_exports
)
SELECT invoiceno::VARCHAR AS invoice_no, orderdate AS ts, quantity, unit_price,
    quantity * unit_price::DECIMAL(38, 4) AS line_total,
    store_id, product_id, transactiondate, amount, shipping, promo_codes
FROM readings
WHERE orderdate IS NOT NULL AND quantity <> 0 AND unit_price >= 0
