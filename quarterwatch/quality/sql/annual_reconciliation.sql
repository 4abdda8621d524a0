SELECT a.series_id, a.year, a.period, a.value AS published_value,
       count(q.value) AS quarter_count,
       if(quarter_count = 4, avg(q.value), NULL) AS quarterly_mean,
       a.value - quarterly_mean AS difference,
       CASE WHEN difference IS NULL THEN 'INCOMPLETE'
            WHEN round(abs(difference), 6) > 0.5 THEN 'MISMATCH'
            ELSE 'MATCH' END AS verdict
FROM silver_observations a
LEFT JOIN silver_observations q ON q.series_id = a.series_id AND q.year = a.year AND q.period_type = 'QUARTERLY'
WHERE a.period = 'Q05' OR a.period_type = 'ANNUAL'
GROUP BY a.series_id, a.year, a.period, a.value
