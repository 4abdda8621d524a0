"""Rebase index series to a common base year so their levels are comparable."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, when

from quarterwatch.functions import stats
from quarterwatch.functions.periods import is_quarter
from quarterwatch.plans.silver import OBSERVATION_KEY

# The publisher's duration code for index series.
INDEX_DURATION = "3"


def rebase_indexes(
    observations: DataFrame, series: DataFrame, base_year: int
) -> DataFrame:
    """Rescale the quarterly values of each index series so the four quarters of ``base_year`` average 100.

    Indexes are published with different base years and cannot be charted together without rebasing.
    ``rebased_value`` is null for a series whose new base year is incomplete or has a non-positive mean.
    """
    index_series = series.filter(col("duration_code") == INDEX_DURATION).selectExpr(
        "series_id", "base_year AS published_base_year"
    )
    base_year_value = when(col("year") == base_year, col("value"))
    series_window = Window.partitionBy("series_id")
    base_mean = when(
        count(base_year_value).over(series_window) == 4,
        avg(base_year_value).over(series_window),
    )
    return (
        observations.filter(is_quarter())
        .join(index_series, "series_id")
        .withColumn("base", base_mean)
        .select(
            *OBSERVATION_KEY,
            "published_base_year",
            "value",
            stats.safe_divide("100 * value", "base", above=stats.MEAN_EPSILON).alias(
                "rebased_value"
            ),
        )
    )
