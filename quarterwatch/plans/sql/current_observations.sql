-- The winning row of each key, with the time of its release.
SELECT series_id, year, period, value, footnote_codes,
       CASE WHEN regexp_full_match(period, 'Q0[1-4]') THEN 'QUARTERLY'
            WHEN regexp_full_match(period, 'A\d+') THEN 'ANNUAL'
            ELSE 'OTHER' END AS period_type,
       released_at
FROM parsed_observations
WHERE readable
QUALIFY row_number() OVER (
    PARTITION BY series_id, year, period
    ORDER BY released_at DESC NULLS LAST, value DESC, footnote_codes DESC NULLS LAST
) = 1
