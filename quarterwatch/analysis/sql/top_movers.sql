SELECT sector_code, year, period,
       row_number() OVER (
           PARTITION BY sector_code, year, period ORDER BY abs(qoq_change_pct) DESC, series_id
       )::INTEGER AS mover_rank,
       series_id, value, qoq_change_pct
FROM quarterly_metrics
LEFT JOIN silver_series USING (series_id)
WHERE qoq_change_pct IS NOT NULL
QUALIFY mover_rank <= 5
