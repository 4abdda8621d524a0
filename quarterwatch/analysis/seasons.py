"""Calendar-aligned comparisons that use range frames rather than row offsets, so gaps never misalign quarters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lag, stddev_samp, when

from quarterwatch.functions import periods, stats
from quarterwatch.plans.silver import OBSERVATION_KEY


def with_calendar_changes(observations: DataFrame) -> DataFrame:
    """Return quarterly rows with QoQ and YoY changes, which are null if the comparison quarter is missing.

    ``yoy_misaligned`` flags rows where a four-row lag is not the same quarter of the previous year.
    """
    series_window = Window.partitionBy("series_id").orderBy("_index")
    quarters = observations.filter(periods.is_quarter()).withColumn(
        "_index", periods.quarter_index()
    )
    quarters_with_lags = quarters.withColumns(
        {
            "_quarter_before": F.max("value").over(series_window.rangeBetween(-1, -1)),
            "_year_before": F.max("value").over(series_window.rangeBetween(-4, -4)),
            "_index_four_rows_back": lag("_index", 4).over(series_window),
        }
    )
    return quarters_with_lags.select(
        *observations.columns,
        expr("value - _quarter_before AS qoq_change"),
        stats.percent_change("value - _quarter_before", "_quarter_before").alias(
            "qoq_change_pct"
        ),
        expr("value - _year_before AS yoy_change"),
        stats.percent_change("value - _year_before", "_year_before").alias(
            "yoy_change_pct"
        ),
        expr("coalesce(_index - _index_four_rows_back != 4, false) AS yoy_misaligned"),
    )


def with_seasonal_scores(
    changes: DataFrame, years: int = 5, min_years: int = 4, threshold: float = 3.0
) -> DataFrame:
    """Score each ``qoq_change`` against the same quarter's changes in the preceding calendar years."""
    same_quarter_window = Window.partitionBy("series_id", "period").orderBy(
        col("year").cast("long")
    )
    baseline_window = same_quarter_window.rangeBetween(-years, -1)
    z_score = stats.safe_divide(
        "qoq_change - seasonal_mean", "seasonal_stddev", above=stats.SPREAD_EPSILON
    )
    return (
        changes.withColumns(
            {
                "seasonal_count": count("qoq_change").over(baseline_window),
                "seasonal_mean": avg("qoq_change").over(baseline_window),
                "seasonal_stddev": stddev_samp("qoq_change").over(baseline_window),
            }
        )
        .withColumn("seasonal_z", when(col("seasonal_count") >= min_years, z_score))
        .withColumn(
            "is_anomaly",
            stats.meets_threshold("abs(seasonal_z)", threshold, decimals=6),
        )
    )


def compute_seasonal_scores(observations: DataFrame) -> DataFrame:
    """Compute a seasonal z-score for each QoQ change, so recurring seasonal patterns are not flagged."""
    changes = with_calendar_changes(observations).filter("qoq_change IS NOT NULL")
    return with_seasonal_scores(changes.select(*OBSERVATION_KEY, "qoq_change"))
