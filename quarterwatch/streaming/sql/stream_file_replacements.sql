SELECT * FROM fetched_lines
WHERE fetch_id IN (
    SELECT arg_max(fetch_id, copy_number) FROM fetched_copies WHERE file_name = 'pr.data.0.Current' GROUP BY source_url)
