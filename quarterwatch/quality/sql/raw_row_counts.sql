SELECT 'observations_raw' AS table_name, count(*) AS row_count FROM observations_raw
UNION ALL SELECT 'series_raw', count(*) FROM series_raw
UNION ALL SELECT 'sector_raw', count(*) FROM sector_raw
UNION ALL SELECT 'class_raw', count(*) FROM class_raw
UNION ALL SELECT 'measure_raw', count(*) FROM measure_raw
UNION ALL SELECT 'population_raw', count(*) FROM population_raw
UNION ALL SELECT name, (SELECT count(*) FROM code_lists_raw WHERE list_name = name)
          FROM (SELECT unnest(['period', 'footnote', 'duration', 'seasonal']) AS name)
