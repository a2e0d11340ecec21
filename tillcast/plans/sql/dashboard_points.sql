-- Every point that the dashboard shows for the stores' series and the planners' uploads.
WITH points AS (
    SELECT 'daily_preview' AS section, NULL::BIGINT AS upload_id, store_id, date,
        daily_revenue AS figure
    FROM store_daily_preview
    UNION ALL
    SELECT 'actual', upload_id, store_id, date, daily_revenue FROM actual_vs_predicted
    UNION ALL
    SELECT 'predicted', upload_id, store_id, date, prediction FROM actual_vs_predicted
    UNION ALL
    SELECT 'growth', upload_id, store_id, date, prob_growth FROM growth_probability_series
    UNION ALL
    SELECT 'forecast_preview', upload_id, store_id, date, prediction FROM forecast_preview
    UNION ALL
    SELECT 'forecast', upload_id, store_id, sales_date, prediction
    FROM forecast_uploads
    WHERE upload_kind = 'future'
)
SELECT * REPLACE (if(isnan(figure), NULL, figure) AS figure)
FROM points
