WITH layouts(file_name, expected) AS (
    VALUES ('pr.data.0.Current', ['series_id', 'year', 'period', 'value', 'footnote_codes']),
           ('pr.series', ['series_id', 'sector_code', 'class_code', 'measure_code', 'duration_code', 'seasonal',
                          'base_year', 'begin_year', 'begin_period', 'end_year', 'end_period']),
           ('pr.sector', ['sector_code', 'sector_name']),
           ('pr.class', ['class_code', 'class_text']),
           ('pr.measure', ['measure_code', 'measure_text'])
),
files AS (
    SELECT source_url, file_name, expected, coalesce(header, []) AS found,
           count(*) FILTER (len(cells) != len(header)) AS ragged_lines
    FROM file_responses
    JOIN layouts USING (file_name)
    LEFT JOIN delimited_lines USING (source_url, file_name)
    WHERE http_status BETWEEN 200 AND 299 AND body IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *,
           list_filter(expected, lambda n: NOT list_contains(found, n)) AS missing,
           list_distinct(list_filter(found, lambda n: n != '' AND NOT list_contains(expected, n))) AS extra,
           list_filter(list_transform(expected, lambda n: list_position(found, n)), lambda p: p > 0) AS places
    FROM files
)
SELECT source_url, file_name,
       coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
       coalesce(array_to_string(list_sort(extra), ','), '') AS extra_columns,
       places != list_sort(places) AS reordered,
       ragged_lines,
       CASE WHEN len(missing) > 0 THEN 'QUARANTINE'
            WHEN len(extra) > 0 OR reordered OR ragged_lines > 0 THEN 'DRIFT'
            ELSE 'OK' END AS verdict
FROM compared
