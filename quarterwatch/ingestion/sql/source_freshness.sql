WITH versions AS (
    SELECT file_name,
           date_trunc('month', make_timestamp(epoch_us(source_modified_at)))::DATE AS release_month,
           min(epoch_us(downloaded_at_utc) - epoch_us(source_modified_at)) FILTER (status = 'SUCCESS') / 1e6 AS delay
    FROM ingestion_log
    WHERE source_modified_at IS NOT NULL
    GROUP BY source_url, file_name, source_modified_at
)
SELECT file_name, release_month,
       count(*) AS version_count,
       count(*) - count(delay) AS never_landed,
       count(*) FILTER (delay > 86400) AS landed_late,
       avg(delay) AS mean_delay_seconds,
       max(delay) AS max_delay_seconds
FROM versions
GROUP BY file_name, release_month
