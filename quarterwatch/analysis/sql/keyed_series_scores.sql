WITH history AS (
    SELECT event_id, user_id, value,
           list(value) OVER (
               PARTITION BY user_id ORDER BY ts, event_id, value ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
           ) AS past,
           list_sort(past)[ceil(len(past) * 0.25)::BIGINT] AS low,
           list_sort(past)[ceil(len(past) * 0.75)::BIGINT] AS high
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
)
SELECT event_id, user_id, value,
       (value - list_avg(past)) / nullif(list_stddev_samp(past), 0) AS z_score_8,
       greatest(value - high, low - value, 0) / nullif(high - low, 0) AS iqr_score,
       (if(round(abs(z_score_8), 9) >= 3, 2, 0)
        + if(iqr_score >= 1.5, 2, 0)
        + if(abs(value - past[-1]) / nullif(abs(past[-1]), 0) * 100 >= 5, 1, 0)
        + if(abs(value - past[-4]) / nullif(abs(past[-4]), 0) * 100 >= 10, 1, 0))::DOUBLE AS anomaly_score,
       CASE WHEN len(past) >= 4
            THEN ['NORMAL', 'NORMAL', 'MEDIUM', 'HIGH', 'HIGH', 'CRITICAL', 'CRITICAL'][anomaly_score::INTEGER + 1]
            ELSE 'INSUFFICIENT_HISTORY' END AS severity
FROM history
