-- The non-blank lines of every delivered file as cells, numbered from the header as line 1.
WITH files AS (
    SELECT source_url, file_name,
           list_filter(regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r\n|\r|\n'),
                       lambda l: regexp_matches(l, '[^ \t]')) AS lines
    FROM file_responses
    WHERE http_status BETWEEN 200 AND 299 AND body IS NOT NULL
)
SELECT source_url, file_name,
       list_transform(string_split(lines[1], chr(9)),
                      lambda n: replace(regexp_replace(n, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ' ', '_')) AS header,
       generate_subscripts(lines, 1) AS line_number,
       string_split(unnest(lines), chr(9)) AS cells
FROM files
