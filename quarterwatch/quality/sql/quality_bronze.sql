SELECT 'BRONZE' AS layer, table_name, 'populated' AS check_name, row_count AS observed, row_count > 0 AS passed
FROM raw_row_counts
UNION ALL
SELECT 'BRONZE', 'population_raw', 'has_records', count(*), count(*) > 0 FROM population_raw
UNION ALL
SELECT 'BRONZE', 'population_raw', 'year_not_null', count(*), count(*) = 0 FROM population_raw WHERE year IS NULL
