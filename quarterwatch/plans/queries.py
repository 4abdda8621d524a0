"""Queries that build each pipeline table from a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterwatch.operators import scoring
from quarterwatch.plans import bronze, gold, serving, silver, statistical
from quarterwatch.plans.silver import OBSERVATION_KEY
from quarterwatch.session import new_scratch_path
from quarterwatch.sources.raw_tables import (
    RawTables,
    is_successful_response,
    read_table,
)


def silver_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest typed value for each series, year and period."""
    return silver.clean_observations_by_series(
        read_table(spark, data_dir, "observations_raw")
    )


def silver_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of clean metadata per series, with its sector, class and measure names."""
    raw = RawTables(spark, data_dir)
    return silver.enrich_series(
        raw["series_raw"], raw["sector_raw"], raw["class_raw"], raw["measure_raw"]
    )


def silver_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed population for each nation and year."""
    return silver.clean_population(read_table(spark, data_dir, "population_raw"))


def silver_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean observations enriched with series metadata and annual population."""
    return silver.enrich_observations(*_build_silver_tables(spark, data_dir))


def dim_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series dimension, with a label and flags for manufacturing and seasonal adjustment."""
    return gold.build_series_dimension(silver_series(spark, data_dir))


def fact_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table of clean observations with dates and series metadata."""
    return gold.build_observation_facts(*_build_silver_tables(spark, data_dir))


def annual_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual totals, summary statistics, year-over-year changes and ranks for each series."""
    observations, series, population = _build_silver_tables(spark, data_dir)
    # Repartition by series so that the aggregation, both windows and the label join share one shuffle.
    return gold.annual_metrics(
        observations.repartition("series_id"), series, population
    )


def quarterly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarter-over-quarter and year-over-year changes, and trailing 4, 8 and 12 quarter statistics."""
    observations = gold.with_dates(silver_observations(spark, data_dir))
    return gold.quarterly_metrics(
        observations.select(*OBSERVATION_KEY, "quarter", "observation_date", "value")
    )


def series_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each series over its full history."""
    return gold.build_series_statistics(
        silver_observations(spark, data_dir), silver_series(spark, data_dir)
    )


def population_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual population with its year-over-year change and trailing three-year mean."""
    return gold.build_population_context(silver_population(spark, data_dir))


def series_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarter's movement direction, magnitude and deviation from the trailing four-quarter mean."""
    movement = gold.with_movement(quarterly_metrics(spark, data_dir))
    return movement.select(*OBSERVATION_KEY, "value", *gold.MOVEMENT_COLUMNS)


def series_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing means, standard deviations and quartiles used to score each quarter."""
    return statistical.build_series_baselines(
        silver_observations(spark, data_dir).select(*OBSERVATION_KEY, "value")
    )


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four signals, anomaly score and severity for each quarter."""
    return statistical.anomaly_scores(silver_observations(spark, data_dir))


def anomaly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detected anomalies with their context and a human-readable reason."""
    observations, series, population = _build_silver_tables(spark, data_dir)
    scores = statistical.score_quarters(gold.with_dates(observations))
    return statistical.anomaly_events(
        silver.with_population(gold.with_labels(scores, series), population)
    )


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's summary metrics as a single row."""
    series = silver.clean_series(read_table(spark, data_dir, "series_raw"))
    return serving.build_overview_single_pass(
        silver_observations(spark, data_dir), series
    )


def dashboard_series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled quarterly values with trailing means and changes for trend charts."""
    return serving.build_series_trend(
        gold.with_labels(
            quarterly_metrics(spark, data_dir), silver_series(spark, data_dir)
        )
    )


def dashboard_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly events with their movement metrics."""
    history = gold.build_quarterly_history(
        gold.with_dates(silver_observations(spark, data_dir))
    )
    scores = scoring.with_rolling_statistics(scoring.score_history(history), sizes=[4])
    return serving.build_anomalies(
        gold.with_labels(scores, silver_series(spark, data_dir))
    )


def dashboard_best_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year with the highest total for each series, with its range of quarterly values."""
    best_years = gold.select_best_years(
        silver_observations(spark, data_dir).repartition("series_id")
    )
    return gold.with_labels(best_years, silver_series(spark, data_dir)).select(
        *serving.BEST_YEAR_COLUMNS
    )


def _build_silver_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        silver_observations(spark, data_dir),
        silver_series(spark, data_dir),
        silver_population(spark, data_dir),
    )
