-- Stated against observed chance of growth, in ten bands.
SELECT len([edge FOR edge IN range(1, 10) IF edge / 10 <= prob_growth])::INT AS band,
    count(*) AS scored_rows, avg(prob_growth) AS mean_probability, avg(growth) AS growth_rate
FROM scored_growth_uploads
GROUP BY band
