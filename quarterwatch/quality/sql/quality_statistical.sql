WITH measured AS (
    SELECT 'anomaly_scores' AS table_name,
           count(*) AS populated,
           count(*) FILTER (severity NOT IN ('INSUFFICIENT_HISTORY', 'NORMAL', 'MEDIUM', 'HIGH', 'CRITICAL'))
               AS severity_valid,
           count(*) FILTER (baseline_ready AND baseline_observation_count < 4) AS readiness_consistent,
           count(*) FILTER (anomaly_score < 0) AS score_not_negative
    FROM anomaly_scores
    JOIN series_baselines USING (series_id, year, period)
    UNION ALL BY NAME
    SELECT 'anomaly_events' AS table_name,
           count(*) FILTER (severity NOT IN ('MEDIUM', 'HIGH', 'CRITICAL')) AS severity_valid,
           count(*) FILTER (anomaly_reason IS NULL OR trim(anomaly_reason, ' ') = '') AS reason_present,
           (SELECT count(*) FROM (
               SELECT 1 FROM anomaly_events GROUP BY series_id, year, period HAVING count(*) > 1
           )) AS unique_grain
    FROM anomaly_events
)
SELECT 'STATISTICAL' AS layer, table_name, check_name, observed, (observed > 0) = (check_name = 'populated') AS passed
FROM (UNPIVOT measured ON COLUMNS(* EXCLUDE (table_name)) INTO NAME check_name VALUE observed)
