WITH loads AS (
    SELECT source_url, released_at, loaded_at, count(*) AS n FROM observations_raw
    WHERE released_at IS NOT NULL
    GROUP BY ALL
),
releases AS (
    SELECT source_url, released_at, count(*) AS load_count, max(n) AS row_count,
           list_sort(list(max(n)) OVER (
               PARTITION BY source_url ORDER BY released_at ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
           )) AS earlier
    FROM loads
    GROUP BY source_url, released_at
)
SELECT * EXCLUDE (earlier),
       if(len(earlier) >= 3, earlier[2], NULL) AS usual_rows,
       CASE WHEN usual_rows IS NULL THEN 'NO_HISTORY'
            WHEN row_count < usual_rows / 2 THEN 'LOW'
            WHEN row_count > usual_rows * 2 THEN 'HIGH'
            ELSE 'OK' END AS alert
FROM releases
