WITH measured AS (
    SELECT 'silver_observations' AS table_name,
           count(*) AS populated,
           (SELECT count(*) FROM (
               SELECT 1 FROM silver_observations GROUP BY series_id, year, period HAVING count(*) > 1
           )) AS unique_grain,
           count(*) - count(series_id) AS series_id_not_null,
           count(*) - count(year) AS year_not_null,
           count(*) - count(period) AS period_not_null,
           count(*) - count(value) AS value_not_null,
           count(*) FILTER (year < 1900 OR year > 2100) AS year_valid,
           count(*) FILTER ((period_type = 'QUARTERLY') != regexp_full_match(period, 'Q0[1-4]')
                            OR (period_type = 'ANNUAL') != regexp_full_match(period, 'A\d+')) AS period_valid
    FROM silver_observations
    UNION ALL BY NAME
    SELECT 'silver_series' AS table_name,
           count(*) AS populated,
           (SELECT count(*) FROM (SELECT 1 FROM silver_series GROUP BY series_id HAVING count(*) > 1)) AS unique_grain,
           count(*) - count(sector_name) AS sector_name_not_null,
           count(*) - count(measure_text) AS measure_text_not_null
    FROM silver_series
    UNION ALL BY NAME
    SELECT 'silver_population' AS table_name,
           count(*) AS populated,
           (SELECT count(*) FROM (SELECT 1 FROM silver_population GROUP BY year HAVING count(*) > 1)) AS unique_grain,
           count(*) FILTER (population <= 0) AS population_positive
    FROM silver_population
    UNION ALL BY NAME
    SELECT 'silver_enriched' AS table_name,
           count(*) AS populated,
           (SELECT count(*) FROM (
               SELECT 1 FROM silver_enriched GROUP BY series_id, year, period HAVING count(*) > 1
           )) AS unique_grain
    FROM silver_enriched
)
SELECT 'SILVER' AS layer, table_name, check_name, observed, (observed > 0) = (check_name = 'populated') AS passed
FROM (UNPIVOT measured ON COLUMNS(* EXCLUDE (table_name)) INTO NAME check_name VALUE observed)
