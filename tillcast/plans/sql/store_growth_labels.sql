-- Each store's gap-free revenue with the day before, the weekly mean and the growth label.
SELECT store_id, date, daily_revenue, prev_revenue, rolling_avg_7, growth
FROM store_training_table
