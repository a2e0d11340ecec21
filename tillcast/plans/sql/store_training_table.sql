-- Features, growth label and train or test flag for every store and day.
SELECT *, lag_1 AS prev_revenue, (day_index > 0 AND daily_revenue > lag_1)::DOUBLE AS growth,
    (day_index + 1)::INT AS rownum,
    day_index < count(*) OVER (PARTITION BY store_id) * 4 // 5 AS is_train
FROM store_daily_features
