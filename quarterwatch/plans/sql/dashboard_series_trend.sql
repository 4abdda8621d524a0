SELECT series_id, series_label, sector_name, class_text, measure_text, year, period,
       q.quarter, q.observation_date, q.value, rolling_4_period_avg, rolling_8_period_avg, rolling_12_period_avg,
       qoq_change, qoq_change_pct, yoy_change, yoy_change_pct
FROM quarterly_metrics q
JOIN fact_observations USING (series_id, year, period)
