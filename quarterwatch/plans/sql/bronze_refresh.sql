WITH kinds AS (
    SELECT unnest(['pr.data.0.Current', 'pr.series', 'pr.sector', 'pr.class', 'pr.measure',
                   'pr.period', 'pr.footnote', 'pr.duration', 'pr.seasonal']) AS file_name
),
names AS (SELECT DISTINCT file_name, unnest(header) AS name FROM delimited_lines WHERE line_number = 1)
SELECT replace(replace(lower(file_name), '.0.', '.'), '.', '_') AS table_name,
       (SELECT count(*) FROM delimited_lines l WHERE l.file_name = k.file_name AND line_number > 1) AS row_count,
       (SELECT coalesce(string_agg(name, ',' ORDER BY name), '') FROM names n
        WHERE n.file_name = k.file_name AND name != '') AS column_names
FROM kinds k
UNION ALL
SELECT 'population', coalesce(max(record_count), 0), 'nation,nation_id,population,year'
FROM ingest_population
WHERE saved
