-- Each store's first and last day and its split sizes.
SELECT store_id, min(date)::VARCHAR AS min_date, max(date)::VARCHAR AS max_date,
    count(*) AS series_days, count(*) FILTER (is_train) AS train_rows,
    count(*) FILTER (NOT is_train) AS test_rows
FROM store_training_table
GROUP BY store_id
