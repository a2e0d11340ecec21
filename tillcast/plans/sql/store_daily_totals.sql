-- Each store's revenue, units and invoices on the days on which it has a line.
SELECT store_id, ts::DATE AS date, round(sum(line_total), 2)::DOUBLE AS daily_revenue,
    sum(quantity)::BIGINT AS daily_quantity, count(DISTINCT [invoice_no]) AS num_transactions
FROM clean_transactions
GROUP BY ALL
