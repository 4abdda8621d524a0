"""Serving layer: the narrow tables that the dashboard reads."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from quarterwatch.functions.periods import is_quarter
from quarterwatch.operators import scoring
from quarterwatch.operators.history import with_history
from quarterwatch.plans import gold

# Columns that the dashboard expects in each of its four tables.
OVERVIEW_COLUMNS = (
    "latest_year",
    "total_series",
    "total_observations",
    "total_anomalies",
    "high_critical_anomalies",
    "critical_anomalies",
)
TREND_COLUMNS = (
    "series_id",
    *gold.LABELS,
    "year",
    "period",
    "quarter",
    "observation_date",
    "value",
    "rolling_4_period_avg",
    "rolling_8_period_avg",
    "rolling_12_period_avg",
    "qoq_change",
    "qoq_change_pct",
    "yoy_change",
    "yoy_change_pct",
)
ANOMALY_COLUMNS = (
    "series_id",
    "series_label",
    "year",
    "period",
    "value",
    "observation_date",
    "rolling_4_period_avg",
    "baseline_deviation",
    "baseline_deviation_pct",
    "z_score",
    "movement_direction",
    "movement_magnitude",
    "anomaly_score",
    "severity",
    "anomaly_reason",
)
BEST_YEAR_COLUMNS = (
    "series_id",
    "series_label",
    "year",
    "annual_value",
    "avg_quarterly_value",
    "min_quarterly_value",
    "max_quarterly_value",
)


def build_overview(
    observations: DataFrame, series: DataFrame, events: DataFrame
) -> DataFrame:
    """Build a single row of summary metrics. Both severity counts are null if there are no events."""
    return _build_overview_row(
        observations.agg(*_observation_aggregates()),
        events.agg(*_event_aggregates()),
        series=series,
    )


def build_overview_single_pass(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Build the ``build_overview`` row without stored events by counting and scoring observations in one pass."""
    keys = ["series_id", "period_type"]
    history = with_history(
        observations, keys, ["year", "period"], "value", scoring.HISTORY_DEPTH
    )
    severity = when(is_quarter() & scoring.is_event(), col("severity"))
    scored = scoring.score_history(history).select("year", severity.alias("severity"))
    return _build_overview_row(
        scored.agg(*_observation_aggregates(), *_event_aggregates()), series=series
    )


def build_series_trend(metrics: DataFrame) -> DataFrame:
    """Select the trend chart columns from labelled quarterly metrics."""
    return metrics.selectExpr(*TREND_COLUMNS)


def build_anomalies(scores: DataFrame) -> DataFrame:
    """Return anomaly events with movement metrics. ``scores`` includes the quarterly metrics, so no join is needed."""
    return gold.with_movement(scoring.extract_events_with_reasons(scores)).selectExpr(
        *ANOMALY_COLUMNS
    )


def select_best_years(annual_metrics: DataFrame) -> DataFrame:
    """Select the top-ranked year for each series from the annual metrics."""
    return annual_metrics.filter("is_best_year").selectExpr(*BEST_YEAR_COLUMNS)


def _observation_aggregates() -> list[Column]:
    return [F.max("year").alias("latest_year"), count("*").alias("total_observations")]


def _event_aggregates() -> list[Column]:
    """Return the event count aggregates. ``severity`` must be null for rows that are not events."""
    return [
        count("severity").alias("total_anomalies"),
        expr(
            f"sum(int(severity IN {scoring.ALERT_SEVERITIES})) AS high_critical_anomalies"
        ),
        expr("sum(int(severity = 'CRITICAL')) AS critical_anomalies"),
    ]


def _build_overview_row(*aggregates: DataFrame, series: DataFrame) -> DataFrame:
    metric_dfs = [
        *aggregates,
        series.selectExpr("count(DISTINCT series_id) AS total_series"),
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    return unioned.agg(*(F.max(name).alias(name) for name in OVERVIEW_COLUMNS))
