"""Statistical layer: baselines, scores and anomaly events with reasons for quarterly observations."""

from pyspark.sql import DataFrame

from quarterwatch.operators import scoring
from quarterwatch.operators.history import drop_history_columns
from quarterwatch.plans import gold
from quarterwatch.plans.silver import OBSERVATION_KEY

# Output columns of the anomaly events table.
EVENT_COLUMNS = (
    "series_id",
    *gold.LABELS,
    "year",
    "period",
    "observation_date",
    "value",
    "previous_value",
    "qoq_change",
    "qoq_change_pct",
    "previous_year_same_quarter",
    "yoy_change",
    "yoy_change_pct",
    "baseline_mean_8",
    "baseline_stddev_8",
    "z_score_8",
    "iqr_score",
    "anomaly_score",
    "severity",
    "movement_direction",
    "anomaly_reason",
    "population",
)


def build_series_baselines(observations: DataFrame) -> DataFrame:
    """Return quarterly observations with their historical baselines."""
    return drop_history_columns(
        scoring.with_baselines(gold.build_quarterly_history(observations))
    )


def score_quarters(
    observations: DataFrame, rules: scoring.ScoringRules = scoring.DEFAULT_RULES
) -> DataFrame:
    """Compute quarterly changes, baselines and scores from clean observations using a single window."""
    return drop_history_columns(
        scoring.score_history(gold.build_quarterly_history(observations), rules=rules)
    )


def anomaly_scores(
    observations: DataFrame, rules: scoring.ScoringRules = scoring.DEFAULT_RULES
) -> DataFrame:
    """Score each quarter and select only its key, value, signals, score and severity."""
    return score_quarters(observations, rules).selectExpr(
        *OBSERVATION_KEY, "value", *scoring.SCORE_COLUMNS
    )


def anomaly_events(
    scores: DataFrame, rules: scoring.ScoringRules = scoring.DEFAULT_RULES
) -> DataFrame:
    """Extract anomaly events with reasons. ``scores`` must include the label, date and population columns."""
    return scoring.extract_events_with_reasons(scores, rules).selectExpr(*EVENT_COLUMNS)
