-- The most recently uploaded finite forecast for each store and day.
SELECT store_id, sales_date AS date, prediction, upload_id, uploaded_at
FROM forecast_uploads
WHERE upload_kind = 'future' AND store_id IS NOT NULL AND sales_date IS NOT NULL
    AND isfinite(prediction)
QUALIFY row_number() OVER (
    PARTITION BY store_id, sales_date ORDER BY uploaded_at DESC, upload_id DESC, prediction DESC
) = 1
