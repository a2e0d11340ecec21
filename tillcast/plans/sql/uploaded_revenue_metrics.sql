-- RMSE and R squared of every uploaded set of hold-out predictions.
SELECT upload_id, count(*) AS scored_rows,
    sqrt(avg(pow(prediction - daily_revenue, 2))) AS rmse,
    CASE
        WHEN min(daily_revenue) < max(daily_revenue)
            THEN 1 - avg(pow(prediction - daily_revenue, 2)) / var_pop(daily_revenue)
    END AS r2
FROM actual_vs_predicted
WHERE isfinite(prediction)
GROUP BY upload_id
