WITH trimmed AS (SELECT trim(COLUMNS(*), ' ') FROM series_raw),
typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(begin_year, '[+-]?\d+') THEN try_cast(begin_year AS INTEGER) END AS begin_year,
        CASE WHEN regexp_full_match(end_year, '[+-]?\d+') THEN try_cast(end_year AS INTEGER) END AS end_year
    )
    FROM trimmed
)
SELECT series_id,
       sector_code,
       (SELECT max(trim(sector_name, ' ')) FROM sector_raw l WHERE trim(l.sector_code, ' ') = s.sector_code)
           AS sector_name,
       class_code,
       (SELECT max(trim(class_text, ' ')) FROM class_raw l WHERE trim(l.class_code, ' ') = s.class_code)
           AS class_text,
       measure_code,
       (SELECT max(trim(measure_text, ' ')) FROM measure_raw l WHERE trim(l.measure_code, ' ') = s.measure_code)
           AS measure_text,
       duration_code, seasonal, base_year, begin_year, begin_period, end_year, end_period
FROM typed s
QUALIFY row_number() OVER (
    PARTITION BY series_id
    ORDER BY end_year DESC, end_period DESC, sector_code DESC, class_code DESC, measure_code DESC,
             duration_code DESC, seasonal DESC, base_year DESC, begin_year DESC, begin_period DESC
) = 1
