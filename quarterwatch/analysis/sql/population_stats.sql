SELECT count(*) AS year_count,
       avg(population) AS mean_population,
       floor(stddev_pop(population) + 0.5) AS standard_deviation
FROM silver_population
WHERE year BETWEEN 2013 AND 2018
