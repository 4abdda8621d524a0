-- The point by which each series is clustered.
SELECT series_id,
       avg((s.movement_direction = 'INCREASE')::INTEGER) AS increase_share,
       avg((movement_magnitude = 'STABLE')::INTEGER) AS stable_share,
       avg((movement_magnitude = 'LARGE')::INTEGER) AS large_share,
       avg((severity != 'NORMAL')::INTEGER) AS event_share
FROM anomaly_scores s
JOIN series_movement USING (series_id, year, period)
WHERE baseline_ready
GROUP BY series_id
HAVING count(*) >= 8
