-- What each day of arrival added to each store-day, and the revenue known by then.
WITH loads AS (
    SELECT store_id, ts::DATE AS date, loaded_at::DATE AS load_date,
        count(*) AS added_lines, sum(line_total) AS added_revenue
    FROM clean_transactions
    GROUP BY ALL
)
SELECT store_id, date, load_date, (load_date - date)::INT AS days_late, added_lines, added_revenue,
    round(sum(added_revenue) OVER (PARTITION BY store_id, date ORDER BY load_date), 2)::DOUBLE
        AS known_revenue
FROM loads
