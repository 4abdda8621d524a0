"""Query entry points that run each analysis on a directory of input tables.

Jobs that write results use ``output``, which defaults to a new scratch directory.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from quarterwatch.analysis import (
    incidents,
    levels,
    questions,
    seasons,
    sectors,
    sketches,
    vintages,
)
from quarterwatch.functions.cells import is_finite
from quarterwatch.operators import history, scoring
from quarterwatch.plans import gold, silver
from quarterwatch.plans import queries as layers
from quarterwatch.plans.warehouse import Warehouse, list_layer_tables
from quarterwatch.session import new_scratch_path
from quarterwatch.sources.raw_tables import RawTables, read_table
from quarterwatch.sources.tables import publish

REPORT_DAYS = (date(2023, 1, 1), date(2024, 1, 1), date(2025, 1, 1))
EVENT_ORDER = ("ts", "event_id", "value")


def population_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_year: int = 2013,
    last_year: int = 2018,
) -> DataFrame:
    """Return the mean and standard deviation of annual population, and write the years used to ``population_years``."""
    years = questions.filter_population_years(
        layers.silver_population(spark, data_dir), first_year, last_year
    )
    path = f"{output or new_scratch_path(spark, 'analysis')}/population_years"
    return questions.summarize_population(publish(years, path))


def best_year_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year with the largest sum of quarterly values for each series."""
    observations = layers.silver_observations(spark, data_dir).repartition("series_id")
    return questions.build_best_year_report(
        observations, layers.silver_series(spark, data_dir)
    )


def series_period_population(
    spark: SparkSession,
    data_dir: str,
    series_id: str = questions.HEADLINE_SERIES,
    period: str = "Q01",
) -> DataFrame:
    """Return each year's value for the given series and period, joined with that year's population."""
    # This predicate works on the padded ids and is pushed down, so Parquet can skip row groups by dictionary.
    candidates = read_table(spark, data_dir, "observations_raw").filter(
        col("series_id").contains(series_id)
    )
    dimensions = layers.silver_series(spark, data_dir), layers.silver_population(
        spark, data_dir
    )
    facts = gold.build_observation_facts(
        silver.clean_observations(candidates), *dimensions
    )
    return questions.build_series_period_report(facts, series_id, period)


def rebased_indexes(
    spark: SparkSession, data_dir: str, base_year: int = 2019
) -> DataFrame:
    """Rebase all index series to a common base year so their levels are comparable."""
    observations = layers.silver_observations(spark, data_dir)
    return levels.rebase_indexes(
        observations, _read_clean_series(spark, data_dir), base_year
    )


def calendar_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar-aligned QoQ and YoY changes, which are null if the comparison quarter is missing."""
    observations = layers.silver_observations(spark, data_dir).select(
        *silver.OBSERVATION_KEY, "value"
    )
    return seasons.with_calendar_changes(observations)


def seasonal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each QoQ change against the same quarter's changes in the previous five years."""
    return seasons.compute_seasonal_scores(layers.silver_observations(spark, data_dir))


def sector_anomaly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate anomaly counts and rates by sector and year, with sector subtotals and a grand total."""
    return sectors.roll_up_anomalies(
        layers.anomaly_scores(spark, data_dir), _read_clean_series(spark, data_dir)
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five series with the largest absolute QoQ percentage change per sector and quarter."""
    return sectors.rank_top_movers(
        layers.quarterly_metrics(spark, data_dir), _read_clean_series(spark, data_dir)
    )


def peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find QoQ changes that are outliers among comparable series in the same sector and quarter."""
    return sectors.find_peer_outliers(
        layers.quarterly_metrics(spark, data_dir), _read_clean_series(spark, data_dir)
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge anomaly events in consecutive quarters into episodes."""
    return incidents.merge_into_episodes(layers.anomaly_scores(spark, data_dir))


def detector_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of anomaly scores against analyst verdicts at each threshold."""
    reviews = read_table(spark, data_dir, "incident_reviews")
    return incidents.evaluate_thresholds(
        layers.anomaly_scores(spark, data_dir), reviews
    )


def revision_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each published observation with its validity interval."""
    path = f"{output or new_scratch_path(spark, 'analysis')}/revision_history"
    return publish(
        vintages.build_version_history(_read_parsed_observations(spark, data_dir)), path
    )


def revision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revision frequency and size per series, to gauge the reliability of alerts on newly released values."""
    return vintages.summarize_revisions(
        vintages.build_version_history(_read_parsed_observations(spark, data_dir))
    )


def observations_as_of(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Sequence[date] = REPORT_DAYS,
) -> DataFrame:
    """Write point-in-time snapshots of the cleaned observations, to reproduce earlier reports."""
    path = f"{output or new_scratch_path(spark, 'analysis')}/observations_as_of"
    return vintages.backfill_snapshots(
        _read_parsed_observations(spark, data_dir), days, path
    )


def first_release_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a point-in-time backtest comparing each quarter's severity at first release with its current severity."""
    return vintages.backtest_first_release_severity(
        _read_parsed_observations(spark, data_dir)
    )


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of quarterly values per measure and duration, to set plausible ranges."""
    return sketches.estimate_value_percentiles(
        layers.silver_observations(spark, data_dir), _read_clean_series(spark, data_dir)
    )


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of loaded series and observation keys."""
    return sketches.estimate_monthly_coverage(
        silver.parse_valid_observations(read_table(spark, data_dir, "observations_raw"))
    )


def keyed_series_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the anomaly detector on each user's time-ordered event values, which have no calendar periods."""
    scored = scoring.score_series(
        _read_event_series(spark, data_dir, "user_id"),
        ["user_id"],
        EVENT_ORDER,
        "value",
    )
    return scored.select(
        "event_id",
        "user_id",
        "value",
        "z_score_8",
        "iqr_score",
        "anomaly_score",
        "severity",
    )


def long_series_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling statistics per event type, where each of the few series is too large for one machine."""
    events = _read_event_series(spark, data_dir, "event_type")
    events_with_lags = history.with_long_history(
        events, ["event_type"], EVENT_ORDER, "value", depth=12
    )
    return scoring.with_rolling_statistics(events_with_lags, sizes=[12]).select(
        "event_id",
        "event_type",
        "value",
        col(history.lag_column_name(1)).alias("previous_value"),
        "rolling_12_period_avg",
        "rolling_12_period_stddev",
    )


def _read_parsed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.parse_valid_observations_by_series(
        read_table(spark, data_dir, "observations_raw")
    )


def _read_clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean_series(read_table(spark, data_dir, "series_raw"))


def _read_event_series(spark: SparkSession, data_dir: str, key_col: str) -> DataFrame:
    events = read_table(spark, data_dir, "events").select(key_col, *EVENT_ORDER)
    return events.filter(
        expr(f"{key_col} IS NOT NULL AND ts IS NOT NULL") & is_finite("value")
    )
