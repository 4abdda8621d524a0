SELECT question, series_id, series_label, year, period, value, population, annual_value,
       year_count, mean_population, standard_deviation
FROM (SELECT 1 AS question, * FROM population_stats
      UNION ALL BY NAME SELECT 2 AS question, * FROM best_year_by_series
      UNION ALL BY NAME SELECT 3 AS question, * FROM series_period_population)
