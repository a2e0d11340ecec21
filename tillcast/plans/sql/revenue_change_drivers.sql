-- The five products whose revenue changed most on each day but the first.
WITH sold AS (
    SELECT product_id, ts::DATE AS date, sum(line_total) AS amount
    FROM clean_transactions
    GROUP BY ALL
), changes AS (
    SELECT coalesce(today.date, yesterday.date + 1) AS date,
        coalesce(today.product_id, yesterday.product_id) AS product_id,
        coalesce(today.amount, 0) AS revenue,
        coalesce(yesterday.amount, 0) AS prev_revenue
    FROM sold AS today
    FULL JOIN sold AS yesterday
        ON today.product_id IS NOT DISTINCT FROM yesterday.product_id
        AND today.date = yesterday.date + 1
)
SELECT date,
    (row_number() OVER (
        PARTITION BY date ORDER BY abs(revenue - prev_revenue) DESC, product_id NULLS LAST
    ))::INT AS place,
    product_id, revenue, prev_revenue, revenue - prev_revenue AS revenue_change
FROM changes
WHERE revenue <> prev_revenue
    AND date > (SELECT min(date) FROM sold)
    AND date <= (SELECT max(date) FROM sold)
QUALIFY place <= 5
