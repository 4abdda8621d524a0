"""Per-series trend-cycle decomposition, sigma clipping and regime detection."""

from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, expr, inline, pandas_udf

from quarterwatch.functions import periods
from quarterwatch.functions.stats import SPREAD_EPSILON
from quarterwatch.models.paths import filter_plausible_quarters, collect_series_arrays

# Limit the batch size, because every series in a batch is padded to the length of the longest.
_SERIES_PER_SOLVE = 500


def decompose_trend_cycle(
    observations: DataFrame, smoothness: float = 1600.0
) -> DataFrame:
    """Compute the Hodrick-Prescott trend and cycle for each quarter. Missing quarters are skipped."""

    @pandas_udf("array<double>")
    def hp_cycles_udf(series_arrays: pd.Series) -> pd.Series:
        return pd.Series(_compute_hp_cycles(list(series_arrays), smoothness))

    fitted = collect_series_arrays(filter_plausible_quarters(observations)).withColumn(
        "cycles", hp_cycles_udf("values")
    )
    exploded_cols = inline(arrays_zip("indexes", "values", "cycles")).alias(
        "index", "value", "cycle"
    )
    return fitted.select("series_id", exploded_cols).select(
        "series_id",
        periods.year_from_index("index").alias("year"),
        periods.period_from_index("index").alias("period"),
        "value",
        expr("value - cycle AS trend"),
        "cycle",
    )


def clip_outliers(metrics: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Compute the mean and standard deviation of each series' quarterly changes after iterative sigma clipping."""

    @pandas_udf(
        "change_count bigint, kept_count bigint, rounds int, clipped_mean double, clipped_stddev double"
    )
    def sigma_clip_udf(series_arrays: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip(changes, z_threshold) for changes in series_arrays]
        )

    arrays_df = collect_series_arrays(metrics, "qoq_change")
    return arrays_df.select("series_id", sigma_clip_udf("values").alias("fit")).select(
        "series_id", "fit.*"
    )


def detect_regimes(
    metrics: DataFrame, min_quarters: int = 8, min_gain: float = 0.05
) -> DataFrame:
    """Split each series at shifts in its mean year-on-year change, using binary segmentation.

    A split must leave at least ``min_quarters`` on each side and explain more than ``min_gain`` of the
    series' variance.
    """

    @pandas_udf("array<int>")
    def boundaries_udf(series_arrays: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _find_segment_boundaries(changes, min_quarters, min_gain)
                for changes in series_arrays
            ]
        )

    segments_sql = """posexplode(transform(slice(bounds, 2, size(bounds)), (stop, i) -> struct(
        indexes[bounds[i]] AS first_index,
        indexes[stop - 1] AS last_index,
        bigint(stop - bounds[i]) AS quarter_count,
        aggregate(slice(values, bounds[i] + 1, stop - bounds[i]), 0D, (total, change) -> total + change) AS total
    ))) AS (position, segment)"""
    segmented = collect_series_arrays(metrics, "yoy_change").withColumn(
        "bounds", boundaries_udf("values")
    )
    return segmented.selectExpr("series_id", segments_sql).select(
        "series_id",
        expr("position + 1 AS regime"),
        *periods.span_columns("segment.first_index", "segment.last_index"),
        "segment.quarter_count",
        expr("segment.total / segment.quarter_count AS mean_yoy_change"),
    )


def _compute_hp_cycles(
    series_arrays: list[np.ndarray], smoothness: float
) -> list[np.ndarray]:
    return [
        cycle
        for batch in batched(series_arrays, _SERIES_PER_SOLVE)
        for cycle in _solve_hp_batch(batch, smoothness)
    ]


def _solve_hp_batch(
    series_arrays: tuple[np.ndarray, ...], smoothness: float
) -> list[np.ndarray]:
    """Compute Hodrick-Prescott cycles for a batch of series in one vectorized solve, linear in series length.

    With D the second-difference operator, cycle = D' (D D' + I / smoothness)^-1 D values. The system
    matrix has the same five diagonals for every length, so all series share one Cholesky factorization.
    """
    lengths = np.array([len(values) for values in series_arrays])
    num_equations = max(lengths.max() - 2, 0)
    # Pad each end with two rows of zeros for the terms that fall outside the matrix.
    solution = np.zeros((num_equations + 4, len(series_arrays)))
    for column, values in enumerate(series_arrays):
        solution[2 : len(values), column] = np.diff(values, 2)

    diagonal = np.ones(num_equations + 4)
    subdiag1 = np.zeros(num_equations + 4)
    subdiag2 = np.zeros(num_equations + 4)
    for row in range(2, num_equations + 2):
        subdiag2[row] = 1 / diagonal[row - 2] if row > 3 else 0
        subdiag1[row] = (
            (-4 - subdiag2[row] * subdiag1[row - 1]) / diagonal[row - 1]
            if row > 2
            else 0
        )
        diagonal[row] = np.sqrt(
            6 + 1 / smoothness - subdiag1[row] ** 2 - subdiag2[row] ** 2
        )
        solution[row] = (
            solution[row]
            - subdiag1[row] * solution[row - 1]
            - subdiag2[row] * solution[row - 2]
        ) / diagonal[row]
    for row in reversed(range(2, num_equations + 2)):
        off_diagonal_sum = (
            subdiag1[row + 1] * solution[row + 1]
            + subdiag2[row + 2] * solution[row + 2]
        )
        solution[row] = np.where(
            row < lengths, (solution[row] - off_diagonal_sum) / diagonal[row], 0
        )

    cycles = np.diff(solution, 2, axis=0).T
    return [cycle[:length].copy() for cycle, length in zip(cycles, lengths)]


def _sigma_clip(
    changes: np.ndarray, z_threshold: float
) -> tuple[int, int, int, float, float | None]:
    inliers, iterations = changes, 0
    while len(inliers) > 1 and (stddev := inliers.std(ddof=1)) > SPREAD_EPSILON:
        is_outlier = (
            np.round(np.abs(inliers - inliers.mean()) / stddev, 6) >= z_threshold
        )
        if not is_outlier.any():
            break
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    return (
        len(changes),
        len(inliers),
        iterations,
        inliers.mean(),
        inliers.std(ddof=1) if len(inliers) > 1 else None,
    )


def _find_segment_boundaries(
    changes: np.ndarray, min_size: int, min_gain: float
) -> list[int]:
    """Return the segment start positions in ascending order, followed by the length of the series."""
    centred = changes - changes.mean()
    total_cost = centred @ centred
    prefix_sums = np.concatenate([[0.0], np.cumsum(centred)])
    bounds = [0, len(changes)]
    pending = [(0, len(changes))] if total_cost > SPREAD_EPSILON else []
    while pending:
        start, stop = pending.pop()
        splits = np.arange(start + min_size, stop - min_size + 1)
        if not len(splits):
            continue
        n_left, n_right = splits - start, stop - splits
        mean_shift = (prefix_sums[splits] - prefix_sums[start]) / n_left - (
            prefix_sums[stop] - prefix_sums[splits]
        ) / n_right
        gains = np.round(
            n_left * n_right / (stop - start) * mean_shift**2 / total_cost, 9
        )
        if gains.max() > min_gain:
            best_split = int(splits[gains.argmax()])
            bounds.append(best_split)
            pending += [(start, best_split), (best_split, stop)]
    return sorted(bounds)
