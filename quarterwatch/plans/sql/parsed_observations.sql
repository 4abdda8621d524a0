-- Every raw row with its cleaned cells, whether it is readable, and the untouched row as "raw".
WITH typed AS (
    SELECT trim(series_id, ' ') AS series_id,
           CASE WHEN regexp_full_match(trim(o.year, ' '), '[+-]?\d+') THEN try_cast(o.year AS INTEGER) END AS year,
           upper(trim(period, ' ')) AS period,
           CASE WHEN regexp_full_match(trim(o.value, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(o.value AS DOUBLE))
                THEN try_cast(o.value AS DOUBLE) END AS value,
           trim(footnote_codes, ' ') AS footnote_codes,
           source_url, released_at, loaded_at, o AS raw
    FROM observations_raw o
)
SELECT *, series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL AND value IS NOT NULL AS readable
FROM typed
