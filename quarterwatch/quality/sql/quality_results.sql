-- The report of the whole suite, without its free-text details.
SELECT *, 100 * avg(passed::INTEGER) OVER () AS pass_rate_pct
FROM (
    SELECT * FROM quality_bronze
    UNION ALL SELECT * FROM quality_silver
    UNION ALL SELECT * FROM quality_gold
    UNION ALL SELECT * FROM quality_statistical
    UNION ALL SELECT 'CROSS-LAYER', 'fact_observations', 'silver_keys_present', count(*), count(*) = 0
              FROM cross_layer_gaps WHERE gap = 'MISSING_IN_GOLD'
)
