-- How far each store's lags and means have moved between training and hold-out.
WITH cells AS (
    SELECT store_id, is_train, feature, figure
    FROM store_training_table
    UNPIVOT (figure FOR feature IN (lag_1, lag_2, lag_3, lag_7, rolling_avg_3, rolling_avg_7))
)
SELECT store_id, feature,
    avg(figure) FILTER (is_train) AS train_mean,
    stddev_samp(figure) FILTER (is_train) AS train_sd,
    avg(figure) FILTER (NOT is_train) AS test_mean,
    CASE
        WHEN count(DISTINCT figure) FILTER (is_train) > 1 THEN (test_mean - train_mean) / train_sd
    END AS shift
FROM cells
GROUP BY store_id, feature
