WITH layouts AS (
    SELECT source_url, fetched_at, fetch_id,
           list_filter(header, lambda n, i: n != '' AND list_position(header, n) = i) AS layout
    FROM fetched_copies
    WHERE len(lines) > 0
), starts AS (
    SELECT * FROM layouts
    QUALIFY layout IS DISTINCT FROM lag(layout) OVER (PARTITION BY source_url ORDER BY fetched_at, fetch_id)
), numbered AS (
    SELECT *, row_number() OVER address::INTEGER AS version, lead(fetched_at) OVER address AS valid_to,
           coalesce(lag(layout) OVER address, layout) AS earlier
    FROM starts
    WINDOW address AS (PARTITION BY source_url ORDER BY fetched_at, fetch_id)
)
SELECT source_url, version, coalesce(array_to_string(layout, ','), '') AS column_names,
       fetched_at AS valid_from, valid_to,
       coalesce(array_to_string(list_sort([n FOR n IN layout IF n NOT IN earlier]), ','), '') AS added_columns,
       coalesce(array_to_string(list_sort([n FOR n IN earlier IF n NOT IN layout]), ','), '') AS removed_columns,
       removed_columns != '' AS breaking
FROM numbered
