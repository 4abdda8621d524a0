SELECT source_url, file_name, source_modified_at, downloaded_at_utc
FROM ingestion_log
WHERE status = 'SUCCESS'
QUALIFY row_number() OVER (
    PARTITION BY source_url ORDER BY source_modified_at DESC NULLS LAST, downloaded_at_utc DESC, file_name DESC
) = 1
