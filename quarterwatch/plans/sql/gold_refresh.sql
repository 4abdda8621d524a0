SELECT 'dim_series' AS table_name, count(*) AS row_count, count(DISTINCT series_id) AS series_count FROM dim_series
UNION ALL SELECT 'fact_observations', count(*), count(DISTINCT series_id) FROM fact_observations
UNION ALL SELECT 'annual_metrics', count(*), count(DISTINCT series_id) FROM annual_metrics
UNION ALL SELECT 'quarterly_metrics', count(*), count(DISTINCT series_id) FROM quarterly_metrics
UNION ALL SELECT 'series_statistics', count(*), count(DISTINCT series_id) FROM series_statistics
UNION ALL SELECT 'population_context', count(*), NULL FROM population_context
UNION ALL SELECT 'series_movement', count(*), count(DISTINCT series_id) FROM series_movement
