-- Each store's area under the ROC curve, from the rank sum of its growth rows, and accuracy.
WITH ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY store_id ORDER BY prob_growth)
            + (count(*) OVER (PARTITION BY store_id, prob_growth) - 1) / 2 AS mid_rank
    FROM scored_growth_uploads
)
SELECT store_id, count(*) AS scored_rows, count(*) FILTER (growth = 1) AS growth_rows,
    (sum(mid_rank * growth) - growth_rows * (growth_rows + 1) / 2)
        / nullif(growth_rows * (scored_rows - growth_rows), 0) AS auc,
    count(*) FILTER (prediction = growth) / count(*) AS accuracy
FROM ranked
GROUP BY store_id
