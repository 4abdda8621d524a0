WITH spans AS (
    SELECT series_id, begin_year, end_year, min(year) AS first_year, max(year) AS last_year
    FROM silver_series
    LEFT JOIN (SELECT * FROM silver_observations WHERE year BETWEEN 1900 AND 2100) USING (series_id)
    WHERE series_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       CASE WHEN first_year IS NULL THEN 'NO_OBSERVATIONS'
            WHEN begin_year IS NULL OR end_year IS NULL THEN 'UNDECLARED'
            WHEN first_year >= begin_year AND last_year <= end_year THEN 'DATA_MISSING'
            ELSE 'METADATA_STALE' END AS finding
FROM spans
WHERE (first_year = begin_year AND last_year = end_year) IS NOT TRUE
