WITH clean AS (
    SELECT fetch_id, trim(series_id, ' ') AS series_id, try_cast(l.year AS INTEGER) AS year,
           upper(trim(period, ' ')) AS period, max(try_cast(l.value AS DOUBLE)) AS value
    FROM fetched_lines l
    WHERE series_id IS NOT NULL AND period IS NOT NULL
      AND regexp_full_match(trim(l.year, ' '), '[+-]?\d+') AND try_cast(l.year AS INTEGER) IS NOT NULL
      AND regexp_full_match(trim(l.value, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
      AND isfinite(try_cast(l.value AS DOUBLE))
    GROUP BY ALL
), pairs AS (
    SELECT fetch_id, source_url, fetched_at, lag(fetch_id) OVER address AS earlier_id,
           coalesce(released_at = lag(released_at) OVER address, false) AS unannounced
    FROM fetched_copies
    WHERE file_name = 'pr.data.0.Current'
    WINDOW address AS (PARTITION BY source_url ORDER BY copy_number)
), earlier AS (
    SELECT p.fetch_id, series_id, year, period, value FROM pairs p JOIN clean c ON c.fetch_id = p.earlier_id
)
SELECT fetch_id, source_url, fetched_at, series_id, year, period,
       CASE WHEN e.value IS NULL THEN 'INSERTED' WHEN c.value IS NULL THEN 'DELETED' ELSE 'REVISED' END AS change,
       e.value AS old_value, c.value AS new_value, unannounced
FROM clean c FULL JOIN earlier e USING (fetch_id, series_id, year, period) JOIN pairs USING (fetch_id)
WHERE e.value IS DISTINCT FROM c.value
