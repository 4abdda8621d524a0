SELECT series_id, series_label, sector_name, class_text, measure_text,
       count(*) AS observation_count,
       min(year) AS first_year,
       max(year) AS last_year,
       avg(value) AS mean_value,
       list(value ORDER BY value)[ceil(count(*) * 0.5)::BIGINT] AS median_value,
       stddev_samp(value) AS stddev_value,
       min(value) AS min_value,
       max(value) AS max_value,
       list(value ORDER BY value)[ceil(count(*) * 0.25)::BIGINT] AS q25,
       list(value ORDER BY value)[ceil(count(*) * 0.75)::BIGINT] AS q75,
       CASE WHEN abs(mean_value) >= 1e-9 THEN stddev_value / abs(mean_value) END AS coefficient_of_variation
FROM fact_observations
GROUP BY series_id, series_label, sector_name, class_text, measure_text
