SELECT 'BRONZE' AS layer, * FROM raw_row_counts
UNION ALL SELECT 'SILVER', table_name, row_count FROM silver_refresh
UNION ALL SELECT 'GOLD', table_name, row_count FROM gold_refresh WHERE table_name != 'series_statistics'
UNION ALL SELECT 'STATISTICAL', table_name, row_count FROM statistical_refresh
