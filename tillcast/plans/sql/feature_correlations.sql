-- The correlation of every two features or labels over the training rows.
WITH names AS (
    SELECT unnest([
        'day_index', 'month', 'day_of_week', 'lag_1', 'lag_2', 'lag_3', 'lag_7',
        'rolling_avg_3', 'rolling_avg_7', 'prev_revenue', 'daily_revenue', 'growth'
    ]) AS name
), cells AS (
    UNPIVOT (
        SELECT * EXCLUDE (daily_quantity, num_transactions, rownum, is_train)
        FROM store_training_table
        WHERE is_train
    ) ON COLUMNS(* EXCLUDE (store_id, date))::DOUBLE INTO NAME name VALUE figure
), measured AS (
    SELECT a.name AS column_a, b.name AS column_b, corr(a.figure, b.figure) AS correlation
    FROM cells AS a
    JOIN cells AS b
        ON a.store_id IS NOT DISTINCT FROM b.store_id AND a.date = b.date AND a.name < b.name
    GROUP BY ALL
    HAVING min(a.figure) < max(a.figure) AND min(b.figure) < max(b.figure)
)
SELECT a.name AS column_a, b.name AS column_b, correlation
FROM names AS a
JOIN names AS b ON a.name < b.name
LEFT JOIN measured ON measured.column_a = a.name AND measured.column_b = b.name
