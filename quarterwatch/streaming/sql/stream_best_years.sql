SELECT series_id, year, annual_value, quarter_count FROM annual_metrics WHERE is_best_year
