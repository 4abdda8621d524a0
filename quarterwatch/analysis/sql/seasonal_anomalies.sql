SELECT c.series_id, c.year, c.period, c.qoq_change,
       count(e.qoq_change) AS seasonal_count,
       avg(e.qoq_change) AS seasonal_mean,
       stddev_samp(e.qoq_change) AS seasonal_stddev,
       CASE WHEN seasonal_count >= 4 AND seasonal_stddev > 1e-6
            THEN (c.qoq_change - seasonal_mean) / seasonal_stddev END AS seasonal_z,
       (round(abs(seasonal_z), 6) >= 3) IS TRUE AS is_anomaly
FROM calendar_changes c
LEFT JOIN calendar_changes e
       ON e.series_id = c.series_id AND e.period = c.period AND c.year::BIGINT - e.year BETWEEN 1 AND 5
WHERE c.qoq_change IS NOT NULL
GROUP BY c.series_id, c.year, c.period, c.qoq_change
