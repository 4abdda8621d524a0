SELECT year, series_id, series_label, period, value, population
FROM fact_observations
WHERE series_id = 'ZQS000000000' AND period = 'Q01'
ORDER BY year DESC
