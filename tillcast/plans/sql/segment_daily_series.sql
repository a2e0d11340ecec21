-- Each market segment's gap-free daily series, from the normalised order tables.
WITH lines AS (
    SELECT c_mktsegment AS segment, o_orderdate::DATE AS date, o_orderkey,
        coalesce(try_cast(trunc(l_quantity) AS BIGINT), 0) AS quantity,
        coalesce(try_cast(p_retailprice::VARCHAR AS DECIMAL(18, 4)), 0) AS price
    FROM lineitem
    JOIN orders ON o_orderkey = l_orderkey
    JOIN part ON p_partkey = l_partkey
    LEFT JOIN customer ON c_custkey = o_custkey
), totals AS (
    SELECT segment, date, round(sum(quantity * price::DECIMAL(38, 4)), 2) AS revenue,
        sum(quantity) AS units, count(DISTINCT o_orderkey) AS invoices
    FROM lines
    WHERE date IS NOT NULL AND quantity <> 0 AND price >= 0
    GROUP BY ALL
), calendar AS (
    SELECT segment, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM totals
    GROUP BY segment
)
SELECT calendar.*, coalesce(revenue, 0)::DOUBLE AS daily_revenue,
    coalesce(units, 0)::BIGINT AS daily_quantity, coalesce(invoices, 0) AS num_transactions
FROM calendar
LEFT JOIN totals
    ON totals.segment IS NOT DISTINCT FROM calendar.segment AND totals.date = calendar.date
