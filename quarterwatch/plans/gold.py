"""Gold layer: the series dimension, the fact table and per-series metrics.

Clean observations have one row per series and period, so every per-series window here is bounded
by the number of calendar periods, regardless of duplicates in the raw data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    desc,
    expr,
    lag,
    row_number,
    stddev_samp,
)

from quarterwatch.functions import periods, stats
from quarterwatch.operators import scoring
from quarterwatch.operators.history import drop_history_columns, with_history
from quarterwatch.plans import silver

SERIES_NAMES = ("sector_name", "class_text", "measure_text")
LABELS = ("series_label", *SERIES_NAMES)

MOVEMENT_COLUMNS = (
    "movement_direction",
    "baseline_deviation",
    "baseline_deviation_pct",
    "z_score",
    "movement_magnitude",
)
DIRECTIONS = ("INCREASE", "DECREASE", "NO_CHANGE")
MAGNITUDES = ("UNKNOWN", "STABLE", "MODERATE", "LARGE")
# Minimum absolute quarter-over-quarter change, in percent, for MODERATE and LARGE movements.
MODERATE_PCT, LARGE_PCT = 1, 5

# Annual totals are compared at this precision so that floating-point summation order cannot break ties.
SUM_DECIMALS = 6


def series_label() -> Column:
    return concat_ws(": ", *SERIES_NAMES)


def is_manufacturing() -> Column:
    return expr("coalesce(contains(lower(sector_name), 'manufactur'), false)")


def movement_magnitude() -> Column:
    return expr(f"""CASE WHEN qoq_change_pct IS NULL THEN 'UNKNOWN'
                 WHEN abs(qoq_change_pct) < {MODERATE_PCT} THEN 'STABLE'
                 WHEN abs(qoq_change_pct) < {LARGE_PCT} THEN 'MODERATE'
                 ELSE 'LARGE' END""")


def with_labels(df: DataFrame, series: DataFrame) -> DataFrame:
    """Add the series label and names to each row. Apply this last to avoid shuffling long strings."""
    joined = df.join(series.select("series_id", *SERIES_NAMES), "series_id", "left")
    return joined.withColumn("series_label", series_label())


def with_dates(observations: DataFrame) -> DataFrame:
    return observations.withColumns(
        {
            "quarter": periods.quarter_number(),
            "observation_date": periods.observation_date(),
        }
    )


def build_series_dimension(series: DataFrame) -> DataFrame:
    """Build the series dimension with a display label and filter flags."""
    return series.withColumns(
        {
            "series_label": series_label(),
            "is_manufacturing": is_manufacturing(),
            "is_seasonally_adjusted": expr(
                "coalesce(seasonal IN ('S', 'Y', 's', 'y'), false)"
            ),
            "series_start_year": col("begin_year"),
            "series_end_year": col("end_year"),
        }
    )


def build_observation_facts(
    observations: DataFrame, series: DataFrame, population: DataFrame
) -> DataFrame:
    """Build the fact table of clean observations with their date, series metadata and annual population."""
    enriched = silver.enrich_observations(observations, series, population)
    non_key_cols = [
        name for name in enriched.columns if name not in silver.OBSERVATION_KEY
    ]
    classified = enriched.select(
        *silver.OBSERVATION_KEY,
        periods.period_type().alias("period_type"),
        *non_key_cols,
    )
    return with_dates(classified).withColumns(
        {"series_label": series_label(), "is_manufacturing": is_manufacturing()}
    )


def build_quarterly_history(observations: DataFrame) -> DataFrame:
    """Return quarterly observations with lag columns. Lags are row-based, so missing quarters are skipped."""
    quarters = observations.filter(periods.is_quarter())
    return with_history(
        quarters, ["series_id"], ["year", "period"], "value", scoring.HISTORY_DEPTH
    )


def quarterly_metrics(observations: DataFrame) -> DataFrame:
    """Return quarterly observations with period-over-period changes and rolling statistics."""
    return drop_history_columns(
        scoring.with_rolling_statistics(
            scoring.with_changes(build_quarterly_history(observations))
        )
    )


def with_movement(metrics: DataFrame) -> DataFrame:
    """Add movement direction and magnitude, and the deviation from the trailing four-quarter mean."""
    deviation = "value - rolling_4_period_avg"
    return metrics.withColumns(
        {
            "movement_direction": stats.change_direction("qoq_change"),
            "baseline_deviation": expr(deviation),
            "baseline_deviation_pct": stats.percent_change(
                deviation, "rolling_4_period_avg", stats.MEAN_EPSILON
            ),
            "z_score": stats.safe_divide(deviation, "rolling_4_period_stddev"),
            "movement_magnitude": movement_magnitude(),
        }
    )


def build_annual_totals(observations: DataFrame) -> DataFrame:
    """Compute the total and summary statistics of quarterly values per series and year, including incomplete years."""
    return (
        observations.filter(periods.is_quarter())
        .groupBy("series_id", "year")
        .agg(
            F.sum("value").alias("annual_value"),
            avg("value").alias("avg_quarterly_value"),
            F.min("value").alias("min_quarterly_value"),
            F.max("value").alias("max_quarterly_value"),
            stddev_samp("value").alias("quarterly_stddev"),
            count("*").alias("quarter_count"),
        )
    )


def year_rank() -> Column:
    """Rank years within each series by descending annual total, breaking ties by latest year."""
    rank_window = Window.partitionBy("series_id").orderBy(
        F.round("annual_value", SUM_DECIMALS).desc(), desc("year")
    )
    return row_number().over(rank_window)


def select_best_years(observations: DataFrame) -> DataFrame:
    """Return the ``build_annual_totals`` row with the highest total for each series."""
    return (
        build_annual_totals(observations)
        .withColumn("year_rank", year_rank())
        .filter("year_rank = 1")
        .drop("year_rank")
    )


def annual_metrics(
    observations: DataFrame, series: DataFrame, population: DataFrame
) -> DataFrame:
    """Build labelled annual totals with each year's rank and change from the previous available year."""
    totals = build_annual_totals(observations)
    previous_total = lag("annual_value").over(
        Window.partitionBy("series_id").orderBy("year")
    )
    ranked = totals.withColumns(
        {"previous_year_value": previous_total, "year_rank": year_rank()}
    )
    change = "annual_value - previous_year_value"
    return silver.with_population(with_labels(ranked, series), population).select(
        *totals.columns,
        "population",
        *LABELS,
        "previous_year_value",
        expr(change).alias("yoy_change"),
        stats.percent_change(
            change, "previous_year_value", at_least=0.5 * 10**-SUM_DECIMALS
        ).alias("yoy_change_pct"),
        "year_rank",
        expr("year_rank = 1 AS is_best_year"),
    )


def build_series_statistics(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Compute summary statistics per series, including annual rows. Quartiles use the nearest-rank method."""
    rank_window = Window.partitionBy("series_id").orderBy("value")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = observations.withColumns(
        {
            "_rank": row_number().over(rank_window),
            "_size": count("*").over(unbounded_window),
        }
    )

    def quantile(probability: float) -> Column:
        return expr(f"min(IF(_rank >= {probability}D * _size, value, NULL))")

    profile = ranked.groupBy("series_id").agg(
        count("*").alias("observation_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        avg("value").alias("mean_value"),
        quantile(0.5).alias("median_value"),
        stddev_samp("value").alias("stddev_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        quantile(0.25).alias("q25"),
        quantile(0.75).alias("q75"),
    )
    variation = expr(
        f"IF(abs(mean_value) >= {stats.MEAN_EPSILON}D, stddev_value / abs(mean_value), NULL)"
    )
    return with_labels(profile, series).select(
        "series_id",
        *LABELS,
        *profile.columns[1:],
        variation.alias("coefficient_of_variation"),
    )


def build_population_context(population: DataFrame) -> DataFrame:
    """Add the year-over-year change and trailing three-year mean to each nation's annual population."""
    nation_window = Window.partitionBy("nation_id").orderBy("year")
    # Cast to decimal because subtracting two 64-bit integers can overflow.
    change = "CAST(population AS DECIMAL(20)) - previous_year_population"
    return population.withColumns(
        {
            "previous_year_population": lag("population").over(nation_window),
            "population_rolling_3_year_avg": avg("population").over(
                nation_window.rowsBetween(-3, -1)
            ),
        }
    ).selectExpr(
        *population.columns,
        "previous_year_population",
        f"try_cast({change} AS BIGINT) AS population_yoy_change",
        f"try_divide(double({change}), previous_year_population) * 100 AS population_yoy_change_pct",
        "population_rolling_3_year_avg",
    )
