WITH cases AS (
    SELECT anomaly_score, verdict
    FROM anomaly_scores
    JOIN review_verdicts USING (series_id, year, period)
    WHERE baseline_ready
),
matrices AS (
    SELECT threshold,
           (SELECT count(*) FROM cases WHERE verdict AND anomaly_score >= threshold) AS true_positives,
           (SELECT count(*) FROM cases WHERE NOT verdict AND anomaly_score >= threshold) AS false_positives,
           (SELECT count(*) FROM cases WHERE verdict AND anomaly_score < threshold) AS false_negatives,
           (SELECT count(*) FROM cases WHERE NOT verdict AND anomaly_score < threshold) AS true_negatives
    FROM (SELECT unnest([1, 2, 3, 4, 5, 6]) AS threshold)
)
SELECT *,
       true_positives / nullif(true_positives + false_positives, 0) AS "precision",
       true_positives / nullif(true_positives + false_negatives, 0) AS recall,
       false_positives / nullif(false_positives + true_negatives, 0) AS false_positive_rate
FROM matrices
