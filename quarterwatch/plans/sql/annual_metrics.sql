WITH totals AS (
    SELECT series_id, year,
           sum(value) AS annual_value,
           avg(value) AS avg_quarterly_value,
           min(value) AS min_quarterly_value,
           max(value) AS max_quarterly_value,
           stddev_samp(value) AS quarterly_stddev,
           count(*) AS quarter_count,
           population, series_label, sector_name, class_text, measure_text
    FROM fact_observations
    WHERE period_type = 'QUARTERLY'
    GROUP BY ALL
)
SELECT *,
       lag(annual_value) OVER (PARTITION BY series_id ORDER BY year) AS previous_year_value,
       annual_value - previous_year_value AS yoy_change,
       CASE WHEN round(previous_year_value, 6) != 0
            THEN yoy_change / abs(previous_year_value) * 100 END AS yoy_change_pct,
       row_number() OVER (PARTITION BY series_id ORDER BY round(annual_value, 6) DESC, year DESC)::INTEGER AS year_rank,
       year_rank = 1 AS is_best_year
FROM totals
