WITH offered AS (
    SELECT trim(series_id, ' ') AS series_id, try_cast(b.year AS INTEGER) AS year, upper(trim(period, ' ')) AS period,
           try_cast(b.value AS DOUBLE) AS value, trim(footnote_codes, ' ') AS footnote_codes
    FROM bronze_observations b
    WHERE regexp_full_match(b.year, ' *[+-]?\d+ *')
      AND regexp_full_match(b.value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
),
incoming AS (
    SELECT * FROM offered
    WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL AND isfinite(value)
    QUALIFY row_number() OVER (
        PARTITION BY series_id, year, period ORDER BY value DESC, footnote_codes DESC NULLS LAST
    ) = 1
)
SELECT series_id, year, period,
       coalesce(i.value, s.value) AS value,
       if(i.value IS NULL, s.footnote_codes, i.footnote_codes) AS footnote_codes,
       CASE WHEN regexp_full_match(period, 'Q0[1-4]') THEN 'QUARTERLY'
            WHEN regexp_full_match(period, 'A\d+') THEN 'ANNUAL'
            ELSE 'OTHER' END AS period_type,
       CASE WHEN s.value IS NULL THEN 'INSERTED'
            WHEN i.value IS NULL THEN 'KEPT'
            WHEN i.value != s.value OR i.footnote_codes IS DISTINCT FROM s.footnote_codes THEN 'UPDATED'
            ELSE 'UNCHANGED' END AS action,
       s.value AS old_value
FROM silver_observations s
FULL JOIN incoming i USING (series_id, year, period)
