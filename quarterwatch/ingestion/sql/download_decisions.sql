SELECT base_url,
       count(file_name) AS files_discovered,
       count(*) FILTER (change_type = 'NEW') AS new_files,
       count(*) FILTER (change_type = 'UPDATED') AS updated_files,
       count(*) FILTER (change_type = 'UNKNOWN') AS unknown_files,
       new_files + updated_files + unknown_files AS files_to_download,
       files_discovered - files_to_download AS files_to_skip,
       files_discovered = 0 AS stopped
FROM (SELECT DISTINCT base_url FROM listing_pages)
LEFT JOIN file_change_status USING (base_url)
GROUP BY base_url
