SELECT series_id, series_label, year, period, e.value, e.observation_date, rolling_4_period_avg,
       baseline_deviation, baseline_deviation_pct, z_score, m.movement_direction, movement_magnitude,
       anomaly_score, severity, anomaly_reason
FROM anomaly_events e
JOIN quarterly_metrics USING (series_id, year, period)
JOIN series_movement m USING (series_id, year, period)
