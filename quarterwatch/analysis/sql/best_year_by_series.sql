SELECT series_id, series_label, year, annual_value FROM annual_metrics WHERE is_best_year ORDER BY series_id
