SELECT series_id, year, period, value, anomaly_score, severity, anomaly_reason
FROM anomaly_events
WHERE severity IN ('HIGH', 'CRITICAL')
