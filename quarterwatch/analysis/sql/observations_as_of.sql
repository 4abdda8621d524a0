SELECT as_of, series_id, year, period, value, footnote_codes, released_at
FROM (SELECT *, unnest([DATE '2023-01-01', DATE '2024-01-01', DATE '2025-01-01']) AS as_of FROM parsed_observations)
WHERE readable AND epoch_us(loaded_at) < epoch_us(as_of::TIMESTAMP)
QUALIFY row_number() OVER (
    PARTITION BY as_of, series_id, year, period
    ORDER BY released_at DESC NULLS LAST, value DESC, footnote_codes DESC NULLS LAST
) = 1
