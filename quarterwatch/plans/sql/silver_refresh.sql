SELECT 'silver_observations' AS table_name, count(*) AS row_count, count(DISTINCT series_id) AS series_count
FROM silver_observations
UNION ALL SELECT 'silver_series', count(*), count(DISTINCT series_id) FROM silver_series
UNION ALL SELECT 'silver_population', count(*), NULL FROM silver_population
UNION ALL SELECT 'silver_enriched', count(*), count(DISTINCT series_id) FROM silver_enriched
