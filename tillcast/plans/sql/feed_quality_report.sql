-- Lines kept, dropped and doubtful, per store and month of arrival.
SELECT store_id, date_trunc('month', loaded_at)::DATE AS load_month,
    count(*) AS line_count,
    count(*) FILTER (reason IS NULL) AS kept,
    count(*) FILTER (reason = 'no_date') AS no_date,
    count(*) FILTER (reason = 'zero_quantity') AS zero_quantity,
    count(*) FILTER (reason = 'negative_price') AS negative_price,
    count(*) FILTER (reason IS NULL AND invoiceno IS NULL) AS null_invoices,
    count(*) FILTER (reason IS NULL AND units < 0) AS return_lines,
    count(*) FILTER (reason IS NULL AND unit_price = 0) AS free_lines
FROM line_readings
GROUP BY ALL
