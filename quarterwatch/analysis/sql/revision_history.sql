WITH releases AS (
    SELECT series_id, year, period, released_at, max(value) AS value
    FROM parsed_observations
    WHERE readable AND released_at IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT * FROM releases
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY series_id, year, period ORDER BY released_at)
)
SELECT series_id, year, period,
       row_number() OVER figure::INTEGER AS version,
       value,
       released_at AS valid_from,
       lead(released_at) OVER figure AS valid_to,
       value - lag(value) OVER figure AS revision
FROM changes
WINDOW figure AS (PARTITION BY series_id, year, period ORDER BY released_at)
