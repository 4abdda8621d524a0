SELECT fetch_id, source_url, fetched_at AS downloaded_at_utc, http_status,
       CASE WHEN trim(fault, ' ') != '' THEN fault
            WHEN http_status IS NULL THEN 'The site did not answer'
            WHEN http_status BETWEEN 200 AND 299 THEN 'The answer with status ' || http_status || ' had no body'
            ELSE 'The site answered with status ' || http_status END AS error_message,
       lag(if(succeeded, fetch_id, NULL) IGNORE NULLS) OVER address AS kept_fetch_id,
       lead(if(succeeded, fetched_at, NULL) IGNORE NULLS) OVER address AS recovered_at
FROM (SELECT *, coalesce(http_status BETWEEN 200 AND 299 AND body IS NOT NULL, false) AS succeeded FROM file_fetches)
WINDOW address AS (PARTITION BY source_url ORDER BY fetched_at, fetch_id)
QUALIFY NOT succeeded
