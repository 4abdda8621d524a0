WITH RECURSIVE numbered AS (
    SELECT series_id, year, period, value, row_number() OVER (PARTITION BY series_id ORDER BY year, period) AS step
    FROM quarterly_metrics
    WHERE year BETWEEN 1900 AND 2100
),
smoothed AS (
    SELECT series_id, year, period, step, value AS level, 0::DOUBLE AS trend, 0::DOUBLE AS total_error
    FROM numbered
    WHERE step = 1
    UNION ALL
    SELECT n.series_id, n.year, n.period, n.step,
           level + trend + 0.5::DOUBLE * (value - (level + trend)),
           trend + 0.05::DOUBLE * (value - (level + trend)),
           total_error + abs(value - (level + trend))
    FROM smoothed s
    JOIN numbered n ON n.series_id = s.series_id AND n.step = s.step + 1
)
SELECT series_id, year AS last_year, period AS last_period, level, trend,
       level + trend AS next_forecast,
       total_error / nullif(step - 1, 0) AS mean_abs_error
FROM smoothed
QUALIFY step = max(step) OVER (PARTITION BY series_id)
