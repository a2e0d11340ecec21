-- True and false positives, and their rates, with each uploaded probability as the threshold.
SELECT DISTINCT prob_growth AS threshold,
    (sum(growth) OVER from_top)::BIGINT AS true_positives,
    (sum(1 - growth) OVER from_top)::BIGINT AS false_positives,
    sum(growth) OVER from_top / nullif(sum(growth) OVER (), 0) AS tpr,
    sum(1 - growth) OVER from_top / nullif(sum(1 - growth) OVER (), 0) AS fpr
FROM scored_growth_uploads
WINDOW from_top AS (ORDER BY prob_growth DESC)
