-- The revenue model's inputs as one array, standardised by the training rows alone.
WITH cells AS (
    SELECT store_id, date, is_train, unnest(range(9)) AS place,
        unnest([
            day_index, lag_1, lag_2, lag_3, lag_7, rolling_avg_3, rolling_avg_7, month, day_of_week
        ]) AS feature
    FROM store_training_table
), scaling AS (
    SELECT place, avg(feature) AS centre, stddev_samp(feature) AS spread
    FROM cells
    WHERE is_train
    GROUP BY place
    HAVING min(feature) < max(feature)
)
SELECT store_id, date, is_train,
    list(coalesce((feature - centre) / spread, 0) ORDER BY place) AS features
FROM cells
LEFT JOIN scaling USING (place)
GROUP BY store_id, date, is_train
