-- The till rolls as transactions.
WITH readings AS (
    SELECT *, coalesce(try_cast(each_gross::VARCHAR AS DECIMAL(18, 4)), 0) AS unit_price
    FROM till_rolls
)
SELECT invoiceno AS invoice_no, transactiondate::TIMESTAMP AS ts, pieces::BIGINT AS quantity,
    unit_price, pieces * unit_price::DECIMAL(38, 4) AS line_total, lane, tax_rate, store_id
FROM readings
WHERE transactiondate IS NOT NULL AND pieces <> 0 AND unit_price >= 0
