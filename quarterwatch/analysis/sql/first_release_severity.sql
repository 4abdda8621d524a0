-- Rebuilds the whole series at every time at which one of its quarters first appeared.
WITH released AS (
    SELECT DISTINCT series_id, year, period, released_at, value
    FROM parsed_observations
    WHERE readable AND released_at IS NOT NULL AND regexp_full_match(period, 'Q0[1-4]')
),
vintages AS (SELECT DISTINCT series_id, min(released_at) AS vintage FROM released GROUP BY series_id, year, period),
snapshots AS (
    SELECT r.series_id, vintage, year, period,
           min(released_at) AS first_released_at,
           first(value ORDER BY released_at DESC, value DESC) AS value
    FROM released r
    JOIN vintages v ON v.series_id = r.series_id AND released_at <= vintage
    GROUP BY ALL
),
history AS (
    SELECT *, list(value) OVER (
        PARTITION BY series_id, vintage ORDER BY year, period ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    ) AS past
    FROM snapshots
),
graded AS (
    SELECT *,
           list_sort(past)[ceil(len(past) * 0.25)::BIGINT] AS low,
           list_sort(past)[ceil(len(past) * 0.75)::BIGINT] AS high,
           if(round(abs(value - list_avg(past)) / nullif(list_stddev_samp(past), 0), 9) >= 3, 2, 0)
           + if(greatest(value - high, low - value) / nullif(high - low, 0) >= 1.5, 2, 0)
           + if(abs(value - past[-1]) / nullif(abs(past[-1]), 0) * 100 >= 5, 1, 0)
           + if(abs(value - past[-4]) / nullif(abs(past[-4]), 0) * 100 >= 10, 1, 0) AS score
    FROM history
    WHERE vintage = first_released_at
)
SELECT series_id, year, period, first_released_at,
       g.value AS first_value,
       CASE WHEN len(past) >= 4 THEN ['NORMAL', 'NORMAL', 'MEDIUM', 'HIGH', 'HIGH', 'CRITICAL', 'CRITICAL'][score + 1]
            ELSE 'INSUFFICIENT_HISTORY' END AS first_severity,
       s.value AS final_value,
       s.severity AS final_severity,
       first_severity IN ('MEDIUM', 'HIGH', 'CRITICAL') AND final_severity NOT IN ('MEDIUM', 'HIGH', 'CRITICAL')
           AS false_alarm
FROM graded g
JOIN anomaly_scores s USING (series_id, year, period)
