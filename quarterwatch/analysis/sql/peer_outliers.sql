WITH moves AS (
    SELECT series_id, year, period, sector_code, duration_code, qoq_change_pct
    FROM quarterly_metrics
    JOIN silver_series USING (series_id)
    WHERE qoq_change_pct IS NOT NULL
),
peers AS (
    SELECT sector_code, duration_code, year, period,
           count(*) AS peer_count,
           list(qoq_change_pct ORDER BY qoq_change_pct)[ceil(count(*) * 0.25)::BIGINT] AS peer_q25,
           list(qoq_change_pct ORDER BY qoq_change_pct)[ceil(count(*) * 0.75)::BIGINT] AS peer_q75
    FROM moves
    GROUP BY sector_code, duration_code, year, period
)
SELECT moves.*, peer_count, peer_q25, peer_q75,
       if(qoq_change_pct > peer_q75, qoq_change_pct - peer_q75, peer_q25 - qoq_change_pct) / (peer_q75 - peer_q25)
           AS peer_score
FROM moves
JOIN peers USING (sector_code, duration_code, year, period)
WHERE peer_count >= 4 AND peer_q75 - peer_q25 > 1e-6 AND round(peer_score, 6) >= 1.5
