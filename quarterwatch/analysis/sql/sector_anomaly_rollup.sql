SELECT CASE grouping(sector_code, year) WHEN 0 THEN 'SECTOR_YEAR' WHEN 1 THEN 'SECTOR' ELSE 'ALL' END AS level,
       sector_code, year,
       count(*) AS scored_count,
       count(*) FILTER (severity != 'NORMAL') AS event_count,
       count(*) FILTER (severity = 'CRITICAL') AS critical_count,
       count(DISTINCT series_id) FILTER (severity != 'NORMAL') AS series_with_events,
       event_count / scored_count AS event_rate
FROM anomaly_scores
LEFT JOIN silver_series USING (series_id)
WHERE baseline_ready
GROUP BY ROLLUP (sector_code, year)
HAVING count(*) > 0
