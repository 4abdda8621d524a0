"""Row-wise arithmetic: safe division and statistics over a small set of columns.

The statistics take ``value_cols``, whose nulls must all come last, and ``count``, the number of
non-null values. This matches the layout of a series' lag columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Means below this are floating-point noise around zero and cannot be used as a percentage base.
MEAN_EPSILON = 1e-9
# Spreads at or below this are floating-point noise between values that should be equal.
SPREAD_EPSILON = 1e-6
# Offsets above this could overflow when squared. Scaling them by a power of two is exact.
_OVERFLOW_THRESHOLD = 2.0**500
_DOWNSCALE_FACTOR = 2.0**-600


def safe_divide(numerator: str, divisor: str, above: float = 0.0) -> Column:
    """Return the quotient, or null if the divisor does not exceed ``above`` or the result is NaN."""
    return expr(
        f"CASE WHEN ({divisor}) > {above!r}D THEN nanvl(({numerator}) / ({divisor}), NULL) END"
    )


def percent_change(change: str, base: str, at_least: float = 0.0) -> Column:
    """Return ``change`` as a percentage of ``abs(base)``, or null if ``abs(base)`` is zero or below ``at_least``."""
    is_valid_base = f"{base} != 0 AND abs({base}) >= {at_least!r}D"
    return expr(f"CASE WHEN {is_valid_base} THEN ({change}) / abs({base}) * 100 END")


def meets_threshold(value: str, threshold: float, decimals: int) -> Column:
    """Check whether a non-negative value, rounded half up, is at least the threshold. Return false for null and NaN."""
    return expr(
        f"coalesce(nanvl({value}, NULL) >= {threshold - 0.5 * 10**-decimals!r}D, false)"
    )


def relative_distance_outside_range(value: str, low: str, high: str) -> Column:
    """Return a value's distance outside a range divided by the range width, or null if the width is zero."""
    return safe_divide(
        f"greatest({value} - {high}, {low} - {value}, 0D)", f"{high} - {low}"
    )


def change_direction(change: str) -> Column:
    return expr(
        f"CASE WHEN {change} > 0 THEN 'INCREASE' WHEN {change} < 0 THEN 'DECREASE' ELSE 'NO_CHANGE' END"
    )


def row_mean(value_cols: Sequence[str], count: str) -> Column:
    return expr(
        f"{value_cols[0]} + try_divide({' + '.join(_offsets_from_first(value_cols))}, {count})"
    )


def overflow_safe_scale(value_cols: Sequence[str]) -> Column:
    """Return a scale factor: a small power of two if the squared offsets could overflow, otherwise 1."""
    abs_offset_sum = " + ".join(
        f"abs({offset})" for offset in _offsets_from_first(value_cols)
    )
    return expr(
        f"IF({abs_offset_sum} > {_OVERFLOW_THRESHOLD!r}D, {_DOWNSCALE_FACTOR!r}D, 1D)"
    )


def row_stddev(value_cols: Sequence[str], count: str, scale: str) -> Column:
    """Return the sample stddev, or null for fewer than two values. ``scale`` is an ``overflow_safe_scale`` column."""
    offsets = _offsets_from_first(value_cols)
    scaled_sum = f"({' + '.join(offsets)}) * {scale}"
    sum_of_squares = " + ".join(f"power({offset} * {scale}, 2)" for offset in offsets)
    sum_squared_deviations = (
        f"abs({sum_of_squares} - power({scaled_sum}, 2) / greatest({count}, 1))"
    )
    return expr(
        f"sqrt(try_divide({sum_squared_deviations}, greatest({count} - 1, 0))) / {scale}"
    )


def to_sorted_array(value_cols: Sequence[str]) -> Column:
    """Return the values as a sorted array, replacing nulls with infinity."""
    filled_sql = ", ".join(
        f"coalesce({column}, double('Infinity'))" for column in value_cols
    )
    return expr(f"sort_array(array({filled_sql}))")


def nearest_rank_quantile(sorted_array: str, count: str, quantile: float) -> Column:
    """Return the element at rank ``ceil(quantile * count)`` of a sorted array, without interpolation."""
    return expr(f"get({sorted_array}, int(ceil({quantile!r}D * {count})) - 1)")


def _offsets_from_first(value_cols: Sequence[str]) -> list[str]:
    """Return SQL expressions for each value's offset from the first, using 0 for nulls.

    Sums of offsets keep their precision at any magnitude and are exactly 0 for equal values. Avoiding
    nulls and branches also keeps the generated method small enough for the JVM to compile.
    """
    return [
        f"coalesce({column} - {value_cols[0]}, 0D)" for column in value_cols[1:]
    ] or ["0D"]
