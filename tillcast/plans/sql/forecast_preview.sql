-- The 30 earliest rows of each uploaded forecast.
WITH forecasts AS (
    SELECT upload_id, store_id, sales_date AS date,
        if(isnan(prediction), NULL, prediction) AS prediction
    FROM forecast_uploads
    WHERE upload_kind = 'future'
)
SELECT upload_id,
    (row_number() OVER (
        PARTITION BY upload_id ORDER BY date NULLS LAST, store_id NULLS LAST, prediction NULLS LAST
    ))::INT AS place,
    store_id, date, prediction
FROM forecasts
QUALIFY place <= 30
