-- The audit rows of an ingestion run, without its times, id and messages, and the bytes it lands.
SELECT c.file_name, source_url, source_modified_at, http_status,
       if(http_status BETWEEN 200 AND 299 AND body IS NOT NULL, 'SUCCESS', 'FAILED') AS status,
       change_type,
       if(status = 'SUCCESS', strlen(body), NULL) AS landed_bytes
FROM file_change_status c
LEFT JOIN file_responses USING (source_url)
WHERE change_type != 'UNCHANGED'
