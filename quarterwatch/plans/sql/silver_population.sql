WITH typed AS (
    SELECT trim(nation_id, ' ') AS nation_id,
           trim(nation, ' ') AS nation,
           CASE WHEN regexp_full_match(trim(p.year, ' '), '[+-]?\d+') THEN try_cast(p.year AS INTEGER) END AS year,
           try_cast(trunc(population) AS BIGINT) AS population
    FROM population_raw p
)
SELECT * FROM typed
WHERE year IS NOT NULL AND population IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY nation_id, year ORDER BY population DESC, nation DESC NULLS LAST) = 1
