SELECT source_url, file_name, strlen(body) AS byte_count, md5(body) AS checksum,
       count(*) OVER copies AS copy_count,
       min(source_url) OVER copies AS first_url
FROM file_responses
WHERE http_status BETWEEN 200 AND 299 AND body IS NOT NULL
WINDOW copies AS (PARTITION BY md5(body))
