WITH bases AS (
    SELECT series_id, avg_quarterly_value AS base FROM annual_metrics
    WHERE year = 2019 AND quarter_count = 4 AND avg_quarterly_value > 1e-9
)
SELECT series_id, year, period, base_year AS published_base_year, value, value / base * 100 AS rebased_value
FROM fact_observations
LEFT JOIN bases USING (series_id)
WHERE period_type = 'QUARTERLY' AND duration_code = '3'
