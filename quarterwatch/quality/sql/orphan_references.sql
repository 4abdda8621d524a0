WITH used AS (
    SELECT 'series' AS kind, series_id AS code FROM silver_observations
    UNION ALL SELECT 'period', period FROM silver_observations
    UNION ALL SELECT 'footnote', note FROM (
        SELECT DISTINCT series_id, year, period, trim(unnest(string_split(footnote_codes, ',')), ' ') AS note
        FROM silver_observations
    ) WHERE note != ''
    UNION ALL SELECT 'sector', sector_code FROM silver_series
    UNION ALL SELECT 'class', class_code FROM silver_series
    UNION ALL SELECT 'measure', measure_code FROM silver_series
    UNION ALL SELECT 'duration', duration_code FROM silver_series
    UNION ALL SELECT 'seasonal', seasonal FROM silver_series
),
listed AS (
    SELECT 'series' AS kind, series_id AS code FROM series_raw
    UNION ALL SELECT 'sector', sector_code FROM sector_raw
    UNION ALL SELECT 'class', class_code FROM class_raw
    UNION ALL SELECT 'measure', measure_code FROM measure_raw
    UNION ALL SELECT list_name, code FROM code_lists_raw
              WHERE list_name IN ('period', 'footnote', 'duration', 'seasonal')
)
SELECT kind, code, count(*) AS row_count
FROM used
ANTI JOIN listed ON listed.kind = used.kind AND trim(listed.code, ' ') = used.code
WHERE code IS NOT NULL
GROUP BY kind, code
