SELECT series_id, series_label, year, annual_value, avg_quarterly_value, min_quarterly_value, max_quarterly_value
FROM annual_metrics
WHERE is_best_year
