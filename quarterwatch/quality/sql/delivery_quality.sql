WITH marked AS (
    SELECT *, count(*) OVER same_key AS copies, count(DISTINCT value) OVER same_key AS distinct_values
    FROM parsed_observations
    WINDOW same_key AS (PARTITION BY source_url, loaded_at, readable, series_id, year, period)
)
SELECT source_url, loaded_at,
       count(*) AS row_count,
       count(*) FILTER (NOT readable) AS rejected_rows,
       count(*) FILTER (readable AND year NOT BETWEEN 1900 AND 2100) AS implausible_years,
       count(*) FILTER (readable AND NOT regexp_full_match(period, 'Q0[1-4]')) AS non_quarter_rows,
       count(DISTINCT (series_id, year, period)) FILTER (readable AND copies > 1) AS repeated_keys,
       count(DISTINCT (series_id, year, period)) FILTER (readable AND distinct_values > 1) AS conflicting_keys
FROM marked
GROUP BY source_url, loaded_at
