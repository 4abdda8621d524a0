SELECT series_id, year, period, b.value,
       deviation_from_mean_8 / nullif(baseline_stddev_8, 0) AS z_score_8,
       abs(b.value - least(greatest(b.value, baseline_q25_8), baseline_q75_8)) / nullif(baseline_iqr_8, 0) AS iqr_score,
       abs(qoq_change_pct) AS movement_magnitude_pct,
       movement_direction,
       baseline_observation_count >= 4 AS baseline_ready,
       (round(abs(z_score_8), 9) >= 3) IS TRUE AS z_anomaly,
       (iqr_score >= 1.5) IS TRUE AS iqr_anomaly,
       (2 * z_anomaly::INTEGER + 2 * iqr_anomaly::INTEGER
        + ((abs(qoq_change_pct) >= 5) IS TRUE)::INTEGER
        + ((abs(yoy_change_pct) >= 10) IS TRUE)::INTEGER)::DOUBLE AS anomaly_score,
       CASE WHEN baseline_ready
            THEN ['NORMAL', 'NORMAL', 'MEDIUM', 'HIGH', 'HIGH', 'CRITICAL', 'CRITICAL'][anomaly_score::INTEGER + 1]
            ELSE 'INSUFFICIENT_HISTORY' END AS severity
FROM series_baselines b
JOIN quarterly_metrics USING (series_id, year, period)
JOIN series_movement USING (series_id, year, period)
