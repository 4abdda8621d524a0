"""Anomaly scoring of each value in a time series against its trailing history.

The ``with_*`` steps are projections over rows with HISTORY_DEPTH lag columns, so the whole detector
needs only one window. Lag 1 is treated as the previous quarter and lag 4 as the previous year.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, when

from quarterwatch.functions import stats
from quarterwatch.functions.cells import quote_identifier
from quarterwatch.operators import history
from quarterwatch.operators.projection import with_columns_no_pushdown

HISTORY_DEPTH = 12

ALERT_SEVERITIES = ("HIGH", "CRITICAL")
EVENT_SEVERITIES = ("MEDIUM", *ALERT_SEVERITIES)
SEVERITIES = ("INSUFFICIENT_HISTORY", "NORMAL", *EVENT_SEVERITIES)

SCORE_COLUMNS = (
    "z_score_8",
    "iqr_score",
    "movement_magnitude_pct",
    "movement_direction",
    "baseline_ready",
    "z_anomaly",
    "iqr_anomaly",
    "anomaly_score",
    "severity",
)


@dataclass(frozen=True)
class Signal:
    """An anomaly check that adds ``weight`` to the score and ``reason`` to the explanation at or above ``threshold``."""

    threshold: float
    weight: float
    reason: str


@dataclass(frozen=True)
class ScoringRules:
    """Detector configuration: four signals, the minimum history and the minimum score for each severity."""

    z: Signal = Signal(3.0, 2.0, "Historical z-score exceeded threshold")
    iqr: Signal = Signal(1.5, 2.0, "Value deviated materially from historical IQR")
    qoq: Signal = Signal(5.0, 1.0, "Large quarter-over-quarter movement")
    yoy: Signal = Signal(10.0, 1.0, "Large year-over-year movement")
    min_history: int = 4
    medium: float = 2.0
    high: float = 3.0
    critical: float = 5.0

    @property
    def max_score(self) -> float:
        return self.z.weight + self.iqr.weight + self.qoq.weight + self.yoy.weight


DEFAULT_RULES = ScoringRules()


def score_series(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    rules: ScoringRules = DEFAULT_RULES,
    rows_per_block: int | None = None,
) -> DataFrame:
    """Add changes, baselines, anomaly score and severity to ordered series of any length.

    Values must be finite and not null. Rows that tie on ``order_by`` are ordered nondeterministically.
    """
    lagged = history.with_long_history(
        rows, keys, order_by, value, HISTORY_DEPTH, rows_per_block
    )
    return history.drop_history_columns(
        score_history(lagged, quote_identifier(value), rules)
    )


def score_history(
    rows: DataFrame, value: str = "value", rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Run all detector steps on rows that already have lag columns."""
    return with_scores(with_baselines(with_changes(rows, value), value), value, rules)


def with_changes(rows: DataFrame, value: str = "value") -> DataFrame:
    """Add absolute and percentage changes, quarter over quarter (lag 1) and year over year (lag 4)."""
    columns = {}
    for prefix, previous_col, lag in (
        ("qoq", "previous_value", 1),
        ("yoy", "previous_year_same_quarter", 4),
    ):
        lag_col = history.lag_column_name(lag)
        columns[previous_col] = col(lag_col)
        columns[f"{prefix}_change"] = expr(f"{value} - {lag_col}")
        columns[f"{prefix}_change_pct"] = stats.percent_change(
            f"{value} - {lag_col}", lag_col
        )
    return rows.withColumns(columns)


def with_rolling_statistics(
    rows: DataFrame, sizes: Sequence[int] = (4, 8, 12)
) -> DataFrame:
    """Add the mean and sample standard deviation of up to ``size`` preceding values for each window size."""
    columns = {}
    for size in sizes:
        columns[f"rolling_{size}_period_avg"] = history.trailing_mean(size)
        columns[f"rolling_{size}_period_stddev"] = history.trailing_stddev(size)
    return history.with_scale_factors(rows, *sizes).withColumns(columns)


def with_baselines(rows: DataFrame, value: str = "value") -> DataFrame:
    """Add trailing means, standard deviations and quartiles, and the deviation from the 8-period mean."""
    count_sql = history.trailing_count_sql(8)
    scaled = history.with_scale_factors(rows, 8, 12)
    baselines = scaled.withColumn(
        "_ascending", stats.to_sorted_array(history.lag_column_names(8))
    ).withColumns(
        {
            "baseline_mean_8": history.trailing_mean(8),
            "baseline_stddev_8": history.trailing_stddev(8),
            "baseline_mean_12": history.trailing_mean(12),
            "baseline_stddev_12": history.trailing_stddev(12),
            "baseline_median_8": stats.nearest_rank_quantile(
                "_ascending", count_sql, 0.5
            ),
            "baseline_q25_8": stats.nearest_rank_quantile(
                "_ascending", count_sql, 0.25
            ),
            "baseline_q75_8": stats.nearest_rank_quantile(
                "_ascending", count_sql, 0.75
            ),
        }
    )
    deviation = f"{value} - baseline_mean_8"
    return baselines.drop("_ascending").withColumns(
        {
            "baseline_iqr_8": expr("baseline_q75_8 - baseline_q25_8"),
            "baseline_observation_count": expr(
                f"bigint({history.trailing_count_sql(12)})"
            ),
            "deviation_from_mean_8": expr(deviation),
            "deviation_pct_from_mean_8": stats.percent_change(
                deviation, "baseline_mean_8", stats.MEAN_EPSILON
            ),
        }
    )


def with_scores(
    rows: DataFrame, value: str = "value", rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Add the signals, weighted anomaly score and severity to rows with changes and baselines."""
    flagged = rows.withColumns(
        {
            "z_score_8": stats.safe_divide(
                "deviation_from_mean_8", "baseline_stddev_8"
            ),
            "iqr_score": stats.relative_distance_outside_range(
                value, "baseline_q25_8", "baseline_q75_8"
            ),
            "movement_magnitude_pct": F.abs("qoq_change_pct"),
            "movement_direction": stats.change_direction("qoq_change"),
            "baseline_ready": expr(
                f"baseline_observation_count >= {rules.min_history}"
            ),
        }
    ).withColumns(
        {
            # Round so that floating-point error in the square root cannot push a z-score of 3 below the threshold.
            "z_anomaly": stats.meets_threshold(
                "abs(z_score_8)", rules.z.threshold, decimals=9
            ),
            "iqr_anomaly": expr(
                f"coalesce(iqr_score >= {rules.iqr.threshold!r}D, false)"
            ),
        }
    )
    score = " + ".join(
        f"IF({condition}, {signal.weight!r}D, 0D)"
        for signal, condition in _signal_conditions(rules)
    )
    severity = f"""CASE WHEN NOT baseline_ready THEN 'INSUFFICIENT_HISTORY'
                        WHEN anomaly_score >= {rules.critical!r}D THEN 'CRITICAL'
                        WHEN anomaly_score >= {rules.high!r}D THEN 'HIGH'
                        WHEN anomaly_score >= {rules.medium!r}D THEN 'MEDIUM'
                        ELSE 'NORMAL' END"""
    return with_columns_no_pushdown(flagged, {"anomaly_score": expr(score)}).withColumn(
        "severity", expr(severity)
    )


def is_event(severity_col: str = "severity") -> Column:
    """Return whether the severity qualifies as an anomaly event; false for null."""
    return expr(f"{severity_col} IS NOT NULL AND {severity_col} IN {EVENT_SEVERITIES}")


def extract_events_with_reasons(
    scores: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Filter scored rows to anomaly events and add an ``anomaly_reason`` listing the triggered signals."""
    reasons = (
        when(expr(condition), signal.reason)
        for signal, condition in _signal_conditions(rules)
    )
    return scores.filter(is_event()).withColumn(
        "anomaly_reason", concat_ws("; ", *reasons)
    )


def _signal_conditions(rules: ScoringRules) -> list[tuple[Signal, str]]:
    """Return each signal paired with the SQL condition that triggers it."""
    return [
        (rules.z, "z_anomaly"),
        (rules.iqr, "iqr_anomaly"),
        (rules.qoq, f"abs(qoq_change_pct) >= {rules.qoq.threshold!r}D"),
        (rules.yoy, f"abs(yoy_change_pct) >= {rules.yoy.threshold!r}D"),
    ]
