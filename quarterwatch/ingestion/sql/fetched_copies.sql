-- Every good fetch with its non-blank lines, its header names and its number among those of its address.
SELECT fetch_id, source_url, file_name, fetched_at, released_at,
       row_number() OVER (PARTITION BY source_url, file_name ORDER BY fetched_at, fetch_id) AS copy_number,
       list_filter(regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r\n|\r|\n'),
                   lambda l: regexp_matches(l, '[^ \t]')) AS lines,
       list_transform(string_split(lines[1], chr(9)),
                      lambda n: replace(regexp_replace(n, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ' ', '_')) AS header
FROM file_fetches
WHERE http_status BETWEEN 200 AND 299 AND body IS NOT NULL
