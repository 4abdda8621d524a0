SELECT series_id, year, period, value,
       CASE sign(qoq_change) WHEN 1 THEN 'INCREASE' WHEN -1 THEN 'DECREASE' ELSE 'NO_CHANGE' END AS movement_direction,
       value - rolling_4_period_avg AS baseline_deviation,
       CASE WHEN abs(rolling_4_period_avg) >= 1e-9
            THEN baseline_deviation / abs(rolling_4_period_avg) * 100 END AS baseline_deviation_pct,
       baseline_deviation / nullif(rolling_4_period_stddev, 0) AS z_score,
       CASE WHEN abs(qoq_change_pct) >= 5 THEN 'LARGE'
            WHEN abs(qoq_change_pct) >= 1 THEN 'MODERATE'
            WHEN abs(qoq_change_pct) >= 0 THEN 'STABLE'
            ELSE 'UNKNOWN' END AS movement_magnitude
FROM quarterly_metrics
