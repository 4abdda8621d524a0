"""Approximate aggregations using mergeable sketches, which keep shuffles small regardless of group size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from quarterwatch.functions.instants import utc_month
from quarterwatch.functions.periods import is_quarter
from quarterwatch.plans.silver import OBSERVATION_KEY

PERCENTILES = {"q01": 0.01, "q25": 0.25, "median_value": 0.5, "q75": 0.75, "q99": 0.99}


def estimate_value_percentiles(
    observations: DataFrame, series: DataFrame, accuracy: int = 20_000
) -> DataFrame:
    """Compute the min, max and approximate percentiles of quarterly values per measure and duration.

    Each percentile is an observed value with a relative rank error of at most about 1/``accuracy``.
    """
    series_codes = series.select("series_id", "measure_code", "duration_code")
    summary = (
        observations.filter(is_quarter())
        .join(series_codes, "series_id", "left")
        .groupBy("measure_code", "duration_code")
        .agg(
            count("*").alias("observation_count"),
            F.min("value").alias("min_value"),
            percentile_approx("value", list(PERCENTILES.values()), accuracy).alias(
                "estimates"
            ),
            F.max("value").alias("max_value"),
        )
    )
    estimates = (
        f"estimates[{index}] AS {name}" for index, name in enumerate(PERCENTILES)
    )
    return summary.selectExpr(
        "measure_code",
        "duration_code",
        "observation_count",
        "min_value",
        *estimates,
        "max_value",
    )


def estimate_monthly_coverage(
    parsed_observations: DataFrame, log2_entries: int = 14
) -> DataFrame:
    """Count rows per load month and estimate monthly and cumulative distinct series and keys.

    A theta sketch retains the 2**``log2_entries`` smallest hashes. It is exact below that size, has
    about 0.8% error above it by default, and is unaffected by row order or duplicates.
    """
    monthly_sketches = parsed_observations.groupBy(
        utc_month("loaded_at").alias("load_month")
    ).agg(
        count("*").alias("row_count"),
        # Hash first, because theta sketches ignore empty strings.
        theta_sketch_agg(xxhash64("series_id"), log2_entries).alias("series"),
        theta_sketch_agg(xxhash64(*OBSERVATION_KEY), log2_entries).alias("keys"),
    )
    # An unpartitioned window is safe here: each month is a single row with two fixed-size sketches.
    cumulative = Window.orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly_sketches.select(
        "load_month",
        "row_count",
        theta_sketch_estimate("series").alias("series_count"),
        theta_sketch_estimate("keys").alias("key_count"),
        theta_sketch_estimate(
            theta_union_agg("series", log2_entries).over(cumulative)
        ).alias("series_to_date"),
        theta_sketch_estimate(
            theta_union_agg("keys", log2_entries).over(cumulative)
        ).alias("keys_to_date"),
    )
