SELECT series_id, series_label, sector_name, class_text, measure_text, year, period, f.observation_date, f.value,
       previous_value, qoq_change, qoq_change_pct, previous_year_same_quarter, yoy_change, yoy_change_pct,
       baseline_mean_8, baseline_stddev_8, z_score_8, iqr_score, anomaly_score, severity, movement_direction,
       -- The published wording of the four signals.
       concat_ws('; ',
                 if(z_anomaly, 'Historical z-score exceeded threshold', NULL),
                 if(iqr_anomaly, 'Value deviated materially from historical IQR', NULL),
                 if(abs(qoq_change_pct) >= 5, 'Large quarter-over-quarter movement', NULL),
                 if(abs(yoy_change_pct) >= 10, 'Large year-over-year movement', NULL)) AS anomaly_reason,
       population
FROM anomaly_scores
JOIN series_baselines USING (series_id, year, period)
JOIN quarterly_metrics USING (series_id, year, period)
JOIN fact_observations f USING (series_id, year, period)
WHERE severity IN ('MEDIUM', 'HIGH', 'CRITICAL')
