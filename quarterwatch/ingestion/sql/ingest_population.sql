WITH judged AS (
    SELECT response_id, fetched_at,
           CASE WHEN (http_status BETWEEN 200 AND 299) IS NOT TRUE THEN 'HTTP_ERROR'
                WHEN document IS NULL THEN 'BAD_JSON'
                WHEN NOT list_contains(json_keys(document), 'data') THEN 'NO_DATA'
                WHEN coalesce(len(records), 0) = 0 THEN 'EMPTY'
                ELSE 'OK' END AS verdict,
           list_transform(
               if(verdict = 'OK', records, NULL),
               lambda r: CASE WHEN regexp_full_match(json_extract(r, '$.Year')::VARCHAR, '-?\d+|"\d+"')
                              THEN try_cast(json_extract_string(r, '$.Year') AS INTEGER) END
           ) AS years
    FROM population_documents
)
SELECT response_id, verdict, len(years) AS record_count, list_min(years) AS first_year, list_max(years) AS last_year,
       verdict = 'OK' AND row_number() OVER (PARTITION BY verdict ORDER BY fetched_at DESC, response_id DESC) = 1
           AS saved
FROM judged
