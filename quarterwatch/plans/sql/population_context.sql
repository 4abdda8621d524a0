SELECT *,
       lag(population) OVER years AS previous_year_population,
       population - previous_year_population AS population_yoy_change,
       population_yoy_change / nullif(previous_year_population, 0) * 100 AS population_yoy_change_pct,
       avg(population) OVER (years ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS population_rolling_3_year_avg
FROM silver_population
WINDOW years AS (PARTITION BY nation_id ORDER BY year)
