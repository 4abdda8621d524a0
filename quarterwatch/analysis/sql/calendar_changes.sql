WITH quarters AS (SELECT series_id, year, period, value, year::BIGINT * 4 + quarter AS t FROM quarterly_metrics)
SELECT c.series_id, c.year, c.period, c.value,
       c.value - q.value AS qoq_change,
       qoq_change / nullif(abs(q.value), 0) * 100 AS qoq_change_pct,
       c.value - y.value AS yoy_change,
       yoy_change / nullif(abs(y.value), 0) * 100 AS yoy_change_pct,
       (lag(c.t, 4) OVER (PARTITION BY c.series_id ORDER BY c.t) != c.t - 4) IS TRUE AS yoy_misaligned
FROM quarters c
LEFT JOIN quarters q ON q.series_id = c.series_id AND q.t = c.t - 1
LEFT JOIN quarters y ON y.series_id = c.series_id AND y.t = c.t - 4
