"""Collect each series into one row of arrays, for models that need the whole series at once.

A clean series has at most four quarters a year, so each array holds only a few hundred values,
and the work is partitioned across the cluster by series.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from quarterwatch.functions import periods


def filter_plausible_quarters(observations: DataFrame) -> DataFrame:
    """Return the quarterly rows, excluding implausible years that would distort a fit."""
    return observations.filter(periods.is_quarter() & periods.is_plausible_year())


def collect_series_arrays(quarters: DataFrame, value_col: str = "value") -> DataFrame:
    """Collect each series' non-null ``values`` and their quarter ``indexes`` into time-ordered arrays."""
    point = struct(
        periods.quarter_index().alias("index"), col(value_col).alias("value")
    )
    return (
        quarters.filter(col(value_col).isNotNull())
        # Partial aggregation does not shrink collect_list data, so plain rows are cheaper to shuffle.
        .repartition("series_id")
        .groupBy("series_id")
        .agg(sort_array(collect_list(point)).alias("path"))
        .select(
            "series_id",
            col("path.index").alias("indexes"),
            col("path.value").alias("values"),
        )
    )
