-- The last entry of each file name on every page.
WITH found AS (
    SELECT page_id, base_url, fetched_at,
           regexp_extract_all(
               html, '(?i)\d\d?/\d\d?/\d{4}\s+\d\d?:\d\d\s+[ap]m\s+\d+\s+<a\s+href=["''][^"'']+["'']>[^<]+</a>'
           ) AS entries
    FROM listing_pages
),
split AS (
    SELECT page_id, base_url, fetched_at, generate_subscripts(entries, 1) AS place,
           regexp_extract(unnest(entries), '(?s)^(\d+)/(\d+)/(\d+)\s+(\d+):(\d+)\s+(.).*?["'']>([^<]+)</.>$',
                          ['m', 'd', 'y', 'h', 'mi', 'half', 'name']) AS e
    FROM found
)
SELECT page_id, fetched_at, base_url,
       regexp_replace(e.name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS file_name,
       base_url || file_name AS source_url,
       CASE WHEN e.h::INTEGER BETWEEN 1 AND 12 AND e.y != '0000'
            THEN try_strptime(concat_ws(' ', e.y, e.m, e.d, e.h, e.mi, upper(e.half) || 'M'), '%Y %m %d %I %M %p')
                 AT TIME ZONE 'UTC' END AS source_modified_at
FROM split
WHERE starts_with(file_name, 'pr.')
QUALIFY row_number() OVER (PARTITION BY page_id, file_name ORDER BY place DESC) = 1
