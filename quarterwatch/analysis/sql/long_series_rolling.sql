SELECT event_id, event_type, value,
       past[-1] AS previous_value,
       list_avg(past) AS rolling_12_period_avg,
       list_stddev_samp(past) AS rolling_12_period_stddev
FROM (
    SELECT *, list(value) OVER (
        PARTITION BY event_type ORDER BY ts, event_id, value ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING
    ) AS past
    FROM events
    WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
)
