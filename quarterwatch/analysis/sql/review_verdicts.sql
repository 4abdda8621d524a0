-- The latest review of each observation that came to a decision.
SELECT series_id, year, period, is_incident AS verdict
FROM incident_reviews
WHERE is_incident IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, year, period ORDER BY reviewed_at DESC, review_id DESC) = 1
