SELECT source_url,
       count(*) AS failure_count,
       min(downloaded_at_utc) AS first_failed_at,
       max(downloaded_at_utc) AS last_failed_at,
       first(http_status ORDER BY downloaded_at_utc DESC, http_status DESC NULLS LAST) AS last_http_status,
       failure_count >= 5 AS quarantined,
       last_failed_at + to_hours([1, 2, 4, 8][failure_count]) AS next_retry_at
FROM (SELECT DISTINCT * FROM ingestion_log) f
WHERE status = 'FAILED' AND NOT EXISTS (
    SELECT 1 FROM ingestion_log s
    WHERE s.source_url = f.source_url AND s.status = 'SUCCESS' AND s.downloaded_at_utc >= f.downloaded_at_utc
)
GROUP BY source_url
