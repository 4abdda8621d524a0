SELECT series_id,
       (observation_date + INTERVAL 3 MONTH)::DATE AS gap_start,
       (next_date - INTERVAL 3 MONTH)::DATE AS gap_end,
       (date_diff('month', observation_date, next_date) // 3 - 1)::INTEGER AS missing_quarters
FROM (
    SELECT *, lead(observation_date) OVER (PARTITION BY series_id ORDER BY observation_date) AS next_date
    FROM quarterly_metrics
    WHERE year BETWEEN 1900 AND 2100
)
WHERE missing_quarters > 0
