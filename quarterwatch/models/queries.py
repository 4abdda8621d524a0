"""Query entry points that run the models on a directory of input tables.

Jobs write their reports under ``output``, or to a new scratch directory if none is given.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from quarterwatch.models import (
    classifier,
    clusters,
    decomposition,
    forecasts,
    pooled,
    similarity,
    unsupervised,
)
from quarterwatch.plans import silver
from quarterwatch.plans.queries import quarterly_metrics, silver_observations
from quarterwatch.session import materialize, new_scratch_path
from quarterwatch.sources.raw_tables import read_table
from quarterwatch.sources.tables import publish

log = logging.getLogger(__name__)


def smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' next quarter with Holt's linear smoothing, and include its historical one-step MAE."""
    return forecasts.apply_holt_smoothing(silver_observations(spark, data_dir))


def seasonal_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' next four quarters from its recent trend and quarterly seasonality."""
    return forecasts.forecast_seasonal_trend(silver_observations(spark, data_dir))


def trend_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each quarterly series into a smooth long-run trend and a cyclical component."""
    return decomposition.decompose_trend_cycle(silver_observations(spark, data_dir))


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' baseline quarterly change, excluding historical outliers."""
    return decomposition.clip_outliers(quarterly_metrics(spark, data_dir))


def growth_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each series into growth regimes to distinguish structural breaks from one-off anomalies."""
    return decomposition.detect_regimes(quarterly_metrics(spark, data_dir))


def series_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group series into five clusters by their share of increases, stable quarters, large moves and events."""
    return clusters.cluster_series(
        clusters.movement_shares(silver_observations(spark, data_dir))
    )


def approx_similar_series(
    spark: SparkSession, data_dir: str, first_year: int = 2019, last_year: int = 2024
) -> DataFrame:
    """Match each series to another with highly correlated quarterly changes over the given years."""
    return similarity.find_similar_series(
        silver_observations(spark, data_dir), first_year, last_year
    )


def pooled_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest the pooled model on the years after 2021, and report its error against the naive baseline."""
    backtest = pooled.forecast_next_quarters(silver_observations(spark, data_dir))
    _publish_report(
        pooled.compute_backtest_errors(backtest), output, "forecast_backtest"
    )
    return backtest.drop("scale")


def incident_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict incident probabilities for quarters after 2017, and report ROC AUC against the rule-based score."""
    reviews = read_table(spark, data_dir, "incident_reviews")
    scored = classifier.predict_incident_probabilities(
        silver_observations(spark, data_dir), reviews
    )
    _publish_report(
        classifier.area_under_roc(scored, ["incident_probability", "anomaly_score"]),
        output,
        "classifier_quality",
    )
    return scored


def unsupervised_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all quarters by a joint anomaly score over their level, seasonal, revision and peer signals."""
    valid_observations = silver.parse_valid_observations(
        read_table(spark, data_dir, "observations_raw")
    )
    series = silver.clean_series(read_table(spark, data_dir, "series_raw"))
    signals_df = materialize(
        unsupervised.compute_anomaly_signals(valid_observations, series)
    )
    return unsupervised.rank_anomalies(
        signals_df, unsupervised.fit_robust_gaussian(signals_df)
    )


def _publish_report(report: DataFrame, output: str | None, name: str) -> None:
    """Publish and log a report of one or two rows."""
    for row in publish(
        report, f"{output or new_scratch_path(report.sparkSession, 'models')}/{name}"
    ).collect():
        log.info("%s: %s", name, row.asDict())
