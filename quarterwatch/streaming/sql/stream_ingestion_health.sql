SELECT to_timestamp(floor(epoch(downloaded_at_utc) / 3600) * 3600) AS hour_start,
       count(*) AS attempts,
       count(*) FILTER (status = 'FAILED') AS failures,
       failures / attempts AS failure_rate,
       failures >= 3 AND failures * 5 >= attempts AS alert
FROM (SELECT DISTINCT * FROM ingestion_log)
GROUP BY hour_start
