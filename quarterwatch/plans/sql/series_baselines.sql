WITH history AS (
    SELECT series_id, year, period, value,
           list_sort(list(value) OVER (series ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)) AS last_8,
           list(value) OVER (series ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS last_12
    FROM silver_observations
    WHERE period_type = 'QUARTERLY'
    WINDOW series AS (PARTITION BY series_id ORDER BY year, period)
)
SELECT series_id, year, period, value,
       list_avg(last_8) AS baseline_mean_8,
       list_stddev_samp(last_8) AS baseline_stddev_8,
       list_avg(last_12) AS baseline_mean_12,
       list_stddev_samp(last_12) AS baseline_stddev_12,
       last_8[ceil(len(last_8) * 0.5)::BIGINT] AS baseline_median_8,
       last_8[ceil(len(last_8) * 0.25)::BIGINT] AS baseline_q25_8,
       last_8[ceil(len(last_8) * 0.75)::BIGINT] AS baseline_q75_8,
       baseline_q75_8 - baseline_q25_8 AS baseline_iqr_8,
       coalesce(len(last_12), 0) AS baseline_observation_count,
       value - baseline_mean_8 AS deviation_from_mean_8,
       CASE WHEN abs(baseline_mean_8) >= 1e-9
            THEN deviation_from_mean_8 / abs(baseline_mean_8) * 100 END AS deviation_pct_from_mean_8
FROM history
