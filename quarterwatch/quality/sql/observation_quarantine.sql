SELECT raw.*,
       concat_ws(',', if(p.series_id IS NULL, 'NULL_SERIES', NULL), if(p.year IS NULL, 'BAD_YEAR', NULL),
                 if(p.period IS NULL, 'NULL_PERIOD', NULL), if(p.value IS NULL, 'BAD_VALUE', NULL)) AS reasons
FROM parsed_observations p
WHERE NOT readable
