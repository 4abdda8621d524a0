SELECT o.* EXCLUDE (period_type),
       s.* EXCLUDE (series_id, begin_year, begin_period, end_year, end_period),
       p.population
FROM silver_observations o
LEFT JOIN silver_series s ON s.series_id = o.series_id
LEFT JOIN (
    SELECT year, list(population ORDER BY nation_id NULLS LAST)[1] AS population FROM silver_population GROUP BY year
) p ON p.year = o.year
