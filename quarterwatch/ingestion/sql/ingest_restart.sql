SELECT source_url,
       c.change_type AS restart_change_type,
       if(status = 'SUCCESS' AND c.source_modified_at IS NOT NULL, 'UNCHANGED', c.change_type) AS rerun_change_type,
       (restart_change_type != 'UNCHANGED')::BIGINT + (rerun_change_type != 'UNCHANGED')::BIGINT AS appended_rows,
       landed_bytes
FROM file_change_status c
LEFT JOIN download_attempts USING (source_url)
