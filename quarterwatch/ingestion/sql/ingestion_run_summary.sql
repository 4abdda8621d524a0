SELECT ingestion_run_id,
       count(*) AS attempts,
       count(DISTINCT source_url) AS file_count,
       count(*) FILTER (status = 'SUCCESS') AS succeeded,
       count(*) FILTER (status = 'FAILED') AS failed,
       min(downloaded_at_utc) AS first_attempt_at,
       max(downloaded_at_utc) AS last_attempt_at
FROM (SELECT DISTINCT * FROM ingestion_log)
GROUP BY ingestion_run_id
