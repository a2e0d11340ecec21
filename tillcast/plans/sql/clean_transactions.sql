-- The invoice lines that cleaning keeps, typed and with their line total.
SELECT invoiceno AS invoice_no, ts, units AS quantity, unit_price,
    units * unit_price::DECIMAL(38, 4) AS line_total,
    store_id, product_id, description, customer_id, loaded_at
FROM line_readings
WHERE reason IS NULL
