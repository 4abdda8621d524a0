SELECT *,
       concat_ws(': ', sector_name, class_text, measure_text) AS series_label,
       coalesce(sector_name ILIKE '%manufactur%', false) AS is_manufacturing,
       coalesce(upper(seasonal) IN ('S', 'Y'), false) AS is_seasonally_adjusted,
       begin_year AS series_start_year,
       end_year AS series_end_year
FROM silver_series
