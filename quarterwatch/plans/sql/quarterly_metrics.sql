SELECT series_id, year, period,
       period[3]::INTEGER AS quarter,
       CASE WHEN year BETWEEN 1 AND 9999 THEN make_date(year, quarter * 3 - 2, 1) END AS observation_date,
       value,
       lag(value) OVER series AS previous_value,
       value - previous_value AS qoq_change,
       qoq_change / nullif(abs(previous_value), 0) * 100 AS qoq_change_pct,
       lag(value, 4) OVER series AS previous_year_same_quarter,
       value - previous_year_same_quarter AS yoy_change,
       yoy_change / nullif(abs(previous_year_same_quarter), 0) * 100 AS yoy_change_pct,
       avg(value) OVER last_4 AS rolling_4_period_avg,
       list_stddev_samp(list(value) OVER last_4) AS rolling_4_period_stddev,
       avg(value) OVER last_8 AS rolling_8_period_avg,
       list_stddev_samp(list(value) OVER last_8) AS rolling_8_period_stddev,
       avg(value) OVER last_12 AS rolling_12_period_avg,
       list_stddev_samp(list(value) OVER last_12) AS rolling_12_period_stddev
FROM silver_observations
WHERE period_type = 'QUARTERLY'
WINDOW series AS (PARTITION BY series_id ORDER BY year, period),
       last_4 AS (series ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
       last_8 AS (series ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING),
       last_12 AS (series ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
