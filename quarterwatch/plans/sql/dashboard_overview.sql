SELECT (SELECT max(year) FROM silver_observations) AS latest_year,
       (SELECT count(DISTINCT series_id) FROM silver_series) AS total_series,
       (SELECT count(*) FROM silver_observations) AS total_observations,
       count(*) AS total_anomalies,
       sum((severity != 'MEDIUM')::INTEGER)::BIGINT AS high_critical_anomalies,
       sum((severity = 'CRITICAL')::INTEGER)::BIGINT AS critical_anomalies
FROM anomaly_events
