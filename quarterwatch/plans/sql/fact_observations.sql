SELECT series_id, year, period, o.period_type,
       e.* EXCLUDE (series_id, year, period),
       CASE WHEN period_type = 'QUARTERLY' THEN try_cast(period[3] AS INTEGER) END AS quarter,
       CASE WHEN year BETWEEN 1 AND 9999 AND period_type != 'OTHER'
            THEN make_date(year, coalesce(quarter, 1) * 3 - 2, 1) END AS observation_date,
       concat_ws(': ', sector_name, class_text, measure_text) AS series_label,
       coalesce(sector_name ILIKE '%manufactur%', false) AS is_manufacturing
FROM silver_enriched e
JOIN silver_observations o USING (series_id, year, period)
