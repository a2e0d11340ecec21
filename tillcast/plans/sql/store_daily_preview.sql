-- The 20 earliest rows of each store's feature table.
SELECT *
FROM store_daily_features
WHERE day_index < 20
