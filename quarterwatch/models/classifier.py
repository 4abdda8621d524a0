"""Incident classifier trained on analysts' verdicts."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from quarterwatch.analysis.incidents import get_latest_verdicts
from quarterwatch.models import features
from quarterwatch.operators import scoring
from quarterwatch.operators.history import lag_column_name
from quarterwatch.plans import gold
from quarterwatch.plans.silver import OBSERVATION_KEY
from quarterwatch.session import materialize


def predict_incident_probabilities(
    observations: DataFrame, reviews: DataFrame, train_until: int = 2017
) -> DataFrame:
    """Fit a logistic regression on verdicts through ``train_until``, and score every later quarter with a baseline.

    Later verdicts are passed through but not used for training. If the training set does not contain
    both classes, the probability falls back to the rule-based score divided by the maximum possible score.
    """
    features_df, feature_cols = _build_features(
        scoring.score_history(gold.build_quarterly_history(observations)).filter(
            "baseline_ready"
        )
    )
    with_verdicts = features_df.join(
        get_latest_verdicts(reviews), list(OBSERVATION_KEY), "left"
    )
    dataset = materialize(
        with_verdicts.filter(f"year > {train_until} OR verdict IS NOT NULL")
    )
    train_df = dataset.filter(col("year") <= train_until).withColumn(
        "label", col("verdict").cast("double")
    )
    test_df = dataset.filter(col("year") > train_until)

    if train_df.select("label").distinct().count() < 2:
        predictions = test_df.withColumn(
            "incident_probability",
            col("anomaly_score") / scoring.DEFAULT_RULES.max_score,
        )
    else:
        assembler = VectorAssembler(
            inputCols=["anomaly_score", *feature_cols], outputCol="features"
        )
        # The IRLS (Newton) solver converges in a few passes, and to the same optimum on every run.
        logistic = GeneralizedLinearRegression(
            family="binomial", regParam=1e-2, predictionCol="incident_probability"
        )
        predictions = (
            Pipeline(stages=[assembler, logistic]).fit(train_df).transform(test_df)
        )
    return predictions.select(
        *OBSERVATION_KEY, "anomaly_score", "verdict", "incident_probability"
    )


def area_under_roc(
    df: DataFrame,
    score_cols: Sequence[str],
    label_col: str = "verdict",
    decimals: int = 5,
) -> DataFrame:
    """Compute ROC AUC per score column: the probability that a positive outranks a negative, with ties counting half.

    Scores are rounded to ``decimals`` places to limit the number of rows in each window partition.
    """
    label_counts = (
        df.filter(col(label_col).isNotNull())
        .unpivot(label_col, list(score_cols), "score", "level")
        .groupBy("score", F.round("level", decimals).alias("level"))
        .agg(
            count_if(label_col).alias("trues"),
            count_if(~col(label_col)).alias("falses"),
        )
    )
    negatives_outranked = (
        F.sum("falses").over(Window.partitionBy("score").orderBy("level"))
        - col("falses") / 2
    )
    return (
        label_counts.withColumn("outranked", negatives_outranked)
        .groupBy("score")
        .agg(
            expr("sum(trues + falses) AS case_count"),
            expr(
                "try_divide(sum(trues * outranked), double(sum(trues)) * sum(falses)) AS area_under_roc"
            ),
        )
    )


def _build_features(scores: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return features measuring each value's deviation from several baselines, and the feature column names."""
    change_sql = features.lagged_change_sql(0)
    deviations = {
        "from_mean": ("z_score_8", "1"),
        "from_quartiles": ("iqr_score", "1"),
        "in_per_cent": ("qoq_change_pct", "1"),
        "from_drift": (f"{change_sql} - {features.drift_sql()}", "usual_change"),
        "from_season": (
            f"{change_sql} - {features.lagged_change_sql(4)}",
            features.seasonal_mae_sql(),
        ),
        # Reverting from a spike is also a large change, but it returns the series to its lag-2 value.
        "from_two_back": (f"value - {lag_column_name(2)}", "usual_change"),
        "previous_move": (features.lagged_change_sql(1), "usual_change"),
    }
    magnitudes = {
        name: f"abs({features.signed_log_ratio_sql(*operands)})"
        for name, operands in deviations.items()
    }
    indicators = {
        "was_flat": "double(baseline_iqr_8 = 0)",
        "touches_zero": "double(value = 0 OR previous_value = 0)",
    }
    interactions = {
        "fresh_jump": "least(from_drift, from_two_back)",
        "extreme_jump": "from_drift * from_drift",
    }
    features_df = (
        scores.withColumn("usual_change", expr(features.mean_abs_change_sql()))
        .selectExpr(
            *OBSERVATION_KEY,
            "anomaly_score",
            *(f"{sql} AS {name}" for name, sql in (magnitudes | indicators).items()),
        )
        .selectExpr("*", *(f"{sql} AS {name}" for name, sql in interactions.items()))
    )
    return features_df, [*magnitudes, *indicators, *interactions]
