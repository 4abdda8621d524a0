WITH quarters AS (
    SELECT *, year::BIGINT * 4 + period[3]::INTEGER AS t, max(t) OVER (PARTITION BY series_id) AS last_t
    FROM anomaly_scores
),
events AS (
    SELECT *, lag(t) OVER (PARTITION BY series_id ORDER BY t) IS DISTINCT FROM t - 1 AS starts
    FROM quarters
    WHERE severity IN ('MEDIUM', 'HIGH', 'CRITICAL')
)
SELECT series_id,
       arg_min(year, t) AS start_year, arg_min(period, t) AS start_period,
       arg_max(year, t) AS end_year, arg_max(period, t) AS end_period,
       count(*) AS event_count,
       max(anomaly_score) AS peak_score,
       arg_max(severity, anomaly_score) AS peak_severity,
       max(t) = max(last_t) AS ongoing
FROM (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY series_id ORDER BY t) AS episode FROM events)
GROUP BY series_id, episode
