"""Find highly correlated series, to detect near-duplicates and corroborate anomalies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size

from quarterwatch.functions.cells import is_finite
from quarterwatch.functions.periods import is_quarter
from quarterwatch.functions.stats import SPREAD_EPSILON
from quarterwatch.models.paths import collect_series_arrays
from quarterwatch.operators.neighbours import SearchConfig, find_nearest_neighbours
from quarterwatch.operators.projection import with_columns_no_pushdown


def build_change_vectors(
    observations: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Build a ``vector`` of quarterly changes for each series with complete, non-constant changes in the year range.

    Vectors are mean-centred and L2-normalized, so the dot product of two is their Pearson correlation.
    """
    num_changes = 4 * (last_year - first_year + 1) - 1
    quarters = observations.filter(
        is_quarter() & col("year").between(first_year, last_year)
    )
    centred_sql = f"""transform(sequence(1, {num_changes}),
                            i -> values[i] - values[i - 1] - (values[{num_changes}] - values[0]) / {num_changes})"""
    complete_series = collect_series_arrays(quarters).filter(
        size("values") == num_changes + 1
    )
    changes = with_columns_no_pushdown(complete_series, {"changes": expr(centred_sql)})
    l2_norm = expr(
        "sqrt(aggregate(changes, 0D, (total, change) -> total + change * change))"
    )
    return (
        with_columns_no_pushdown(changes, {"length": l2_norm})
        .filter(
            (col("length") / (num_changes - 1) ** 0.5 > SPREAD_EPSILON)
            & is_finite("length")
        )
        .selectExpr(
            "series_id AS id", "transform(changes, change -> change / length) AS vector"
        )
    )


def find_similar_series(
    observations: DataFrame,
    first_year: int = 2019,
    last_year: int = 2024,
    min_correlation: float = 0.9,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each series' most correlated match found by approximate search, with their exact correlation."""
    matches = find_nearest_neighbours(
        build_change_vectors(observations, first_year, last_year), config
    )
    return matches.filter(col("similarity") >= min_correlation).selectExpr(
        "id AS series_id",
        "partner AS similar_series_id",
        "least(similarity, 1D) AS correlation",
    )
