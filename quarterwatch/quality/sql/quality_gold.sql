WITH measured AS (
    SELECT 'dim_series' AS table_name,
           count(*) AS populated,
           (SELECT count(*) FROM (SELECT 1 FROM dim_series GROUP BY series_id HAVING count(*) > 1)) AS unique_grain,
           count(*) FILTER (series_label IS NULL OR trim(series_label, ' ') = '') AS label_present
    FROM dim_series
    UNION ALL BY NAME
    SELECT 'fact_observations' AS table_name,
           count(*) AS populated,
           (SELECT count(*) FROM (
               SELECT 1 FROM fact_observations GROUP BY series_id, year, period HAVING count(*) > 1
           )) AS unique_grain,
           count(*) FILTER (period_type = 'QUARTERLY' AND (quarter IN (1, 2, 3, 4)) IS NOT TRUE) AS quarter_valid,
           count(*) FILTER (period_type != 'OTHER' AND observation_date IS NULL) AS date_present
    FROM fact_observations
    UNION ALL BY NAME
    SELECT 'annual_metrics' AS table_name,
           count(*) AS populated,
           (SELECT count(*) FROM (
               SELECT 1 FROM annual_metrics GROUP BY series_id, year HAVING count(*) > 1
           )) AS unique_grain,
           (SELECT count(*) FROM (
               SELECT 1 FROM annual_metrics GROUP BY series_id HAVING count(*) FILTER (is_best_year) != 1
           )) AS one_best_year
    FROM annual_metrics
    UNION ALL BY NAME
    SELECT 'quarterly_metrics' AS table_name,
           count(*) AS populated,
           (SELECT count(*) FROM (
               SELECT 1 FROM quarterly_metrics GROUP BY series_id, year, period HAVING count(*) > 1
           )) AS unique_grain
    FROM quarterly_metrics
    UNION ALL BY NAME
    SELECT 'population_context' AS table_name,
           count(*) AS populated,
           (SELECT count(*) FROM (SELECT 1 FROM population_context GROUP BY year HAVING count(*) > 1)) AS unique_grain
    FROM population_context
    UNION ALL BY NAME
    SELECT 'series_movement' AS table_name,
           count(*) AS populated,
           count(*) FILTER (movement_direction NOT IN ('INCREASE', 'DECREASE', 'NO_CHANGE')) AS direction_valid,
           count(*) FILTER (movement_magnitude NOT IN ('UNKNOWN', 'STABLE', 'MODERATE', 'LARGE')) AS magnitude_valid
    FROM series_movement
)
SELECT 'GOLD' AS layer, table_name, check_name, observed, (observed > 0) = (check_name = 'populated') AS passed
FROM (UNPIVOT measured ON COLUMNS(* EXCLUDE (table_name)) INTO NAME check_name VALUE observed)
