-- The uploaded growth probabilities from 0 to 1, each with its day's true growth.
SELECT store_id, prob_growth, prediction, growth
FROM growth_probability_series
JOIN store_training_table USING (store_id, date)
WHERE prob_growth BETWEEN 0 AND 1
