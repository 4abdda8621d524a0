WITH figures AS (
    SELECT series_id, max(version) - 1 AS revisions, arg_max(value, version) - arg_min(value, version) AS net
    FROM revision_history
    GROUP BY series_id, year, period
)
SELECT series_id,
       count(*) AS figure_count,
       count(*) FILTER (revisions > 0) AS revised_count,
       max(revisions) AS most_revisions,
       avg(net) FILTER (revisions > 0) AS mean_revision,
       avg(abs(net)) FILTER (revisions > 0) AS mean_abs_revision,
       avg((net > 0)::INTEGER) FILTER (revisions > 0) AS upward_share
FROM figures
GROUP BY series_id
