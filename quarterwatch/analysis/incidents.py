"""Group anomaly events into episodes and evaluate anomaly scores against analyst verdicts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, inline, lead, max_by, row_number

from quarterwatch.functions import periods, stats
from quarterwatch.operators.groups import keep_top_row_per_key
from quarterwatch.operators.scoring import is_event
from quarterwatch.plans.silver import OBSERVATION_KEY


def merge_into_episodes(scores: DataFrame) -> DataFrame:
    """Merge events in consecutive calendar quarters into episodes, so a sustained anomaly raises one alert."""
    series_window = Window.partitionBy("series_id").orderBy("year", "period")
    events = (
        scores.withColumns(
            {
                "index": periods.quarter_index(),
                "is_last": lead("year").over(series_window).isNull(),
            }
        ).filter(is_event())
        # Gaps and islands: quarter index minus row number is constant across consecutive quarters.
        .withColumn("run", col("index") - row_number().over(series_window))
    )
    episodes = events.groupBy("series_id", "run").agg(
        F.min("index").alias("first_index"),
        F.max("index").alias("last_index"),
        count("*").alias("event_count"),
        F.max("anomaly_score").alias("peak_score"),
        max_by("severity", "anomaly_score").alias("peak_severity"),
        bool_or("is_last").alias("ongoing"),
    )
    span_cols = periods.span_columns("first_index", "last_index")
    return episodes.select(
        "series_id", *span_cols, "event_count", "peak_score", "peak_severity", "ongoing"
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null review decision for each observation as ``verdict``."""
    decided_reviews = reviews.filter("is_incident IS NOT NULL")
    latest_reviews = keep_top_row_per_key(
        decided_reviews, OBSERVATION_KEY, ["reviewed_at", "review_id", "is_incident"]
    )
    return latest_reviews.select(*OBSERVATION_KEY, col("is_incident").alias("verdict"))


def evaluate_thresholds(
    scores: DataFrame, reviews: DataFrame, thresholds: Sequence[int] = range(1, 7)
) -> DataFrame:
    """Compute the confusion matrix and derived rates for each threshold, flagging scores at or above it."""
    labelled_scores = scores.filter("baseline_ready").join(
        get_latest_verdicts(reviews), list(OBSERVATION_KEY)
    )
    matrices_sql = ", ".join(
        f"""struct({threshold} AS threshold,
                   count_if(anomaly_score >= {threshold} AND verdict) AS true_positives,
                   count_if(anomaly_score >= {threshold} AND NOT verdict) AS false_positives,
                   count_if(anomaly_score < {threshold} AND verdict) AS false_negatives,
                   count_if(anomaly_score < {threshold} AND NOT verdict) AS true_negatives)"""
        for threshold in thresholds
    )
    return (
        labelled_scores.selectExpr(f"array({matrices_sql}) AS matrices")
        .select(inline("matrices"))
        .withColumns(
            {
                "precision": stats.safe_divide(
                    "true_positives", "true_positives + false_positives"
                ),
                "recall": stats.safe_divide(
                    "true_positives", "true_positives + false_negatives"
                ),
                "false_positive_rate": stats.safe_divide(
                    "false_positives", "false_positives + true_negatives"
                ),
            }
        )
    )
