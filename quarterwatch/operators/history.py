"""Lag columns for each row of a series, and trailing statistics computed from them.

Spark recomputes a sliding aggregate from scratch for every row and frame. Fetching the few
preceding values once as lags, and doing the arithmetic in generated code, is several times faster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_set,
    desc,
    explode,
    lit,
    row_number,
)

from quarterwatch.functions.cells import quote_identifier
from quarterwatch.functions.stats import row_mean, overflow_safe_scale, row_stddev
from quarterwatch.operators.blocks import (
    BLOCK,
    IS_SPLIT,
    Blocks,
    split_into_blocks,
    drop_block_columns,
)

_PREFIX = "_back_"
_LENGTH = f"{_PREFIX}count"
_SCALE = f"{_PREFIX}scale_"


def lag_column_name(lag: int) -> str:
    """Return the name of the column that holds the value ``lag`` rows back."""
    return f"{_PREFIX}{lag}"


def lag_column_names(window_size: int) -> list[str]:
    return [lag_column_name(lag) for lag in range(1, window_size + 1)]


def trailing_count_sql(window_size: int) -> str:
    """Return SQL for the number of preceding rows, capped at ``window_size``."""
    return f"least({_LENGTH}, {window_size})"


def trailing_mean(window_size: int) -> Column:
    return row_mean(lag_column_names(window_size), trailing_count_sql(window_size))


def trailing_stddev(window_size: int) -> Column:
    """Return the trailing standard deviation. Apply ``with_scale_factors`` for this window size first."""
    return row_stddev(
        lag_column_names(window_size),
        trailing_count_sql(window_size),
        f"{_SCALE}{window_size}",
    )


def with_scale_factors(df: DataFrame, *window_sizes: int) -> DataFrame:
    """Add a scale factor column per window size to prevent overflow in ``trailing_stddev``."""
    return df.withColumns(
        {
            f"{_SCALE}{size}": overflow_safe_scale(lag_column_names(size))
            for size in window_sizes
        }
    )


def with_history(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    depth: int,
) -> DataFrame:
    """Add ``depth`` lags of ``value_col`` within each series. Values must not be null.

    Each series is sorted in a single task, so use this only for short series, such as quarterly ones.
    """
    window_sql = f"OVER (PARTITION BY {', '.join(map(quote_identifier, keys))} ORDER BY {', '.join(map(quote_identifier, order_by))})"
    lag_exprs = (
        f"double(lag({quote_identifier(value_col)}, {lag}) {window_sql}) AS {lag_column_name(lag)}"
        for lag in range(1, depth + 1)
    )
    return df.selectExpr(
        "*", *lag_exprs, f"least(row_number() {window_sql} - 1, {depth}) AS {_LENGTH}"
    )


def with_long_history(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    depth: int,
    block_rows: int | None = None,
) -> DataFrame:
    """Compute the same result as ``with_history`` for series of any length.

    Long series are split into blocks that run in parallel, each prefixed with the preceding rows its lags need.
    """
    blocks = split_into_blocks(df, keys, order_by, block_rows)
    if not blocks.any_cut:
        return with_history(df, keys, order_by, value_col, depth)
    original_df = blocks.rows.withColumn("_is_own", lit(True))
    overlap_df = _build_overlap_rows(blocks, keys, depth).withColumn(
        "_is_own", lit(False)
    )
    history = with_history(
        original_df.unionByName(overlap_df),
        [*keys, BLOCK],
        blocks.order,
        value_col,
        depth,
    )
    return drop_block_columns(history.filter("_is_own").drop("_is_own"))


def drop_history_columns(df: DataFrame) -> DataFrame:
    return df.drop(*(name for name in df.columns if name.startswith(_PREFIX)))


def _build_overlap_rows(blocks: Blocks, keys: Sequence[str], depth: int) -> DataFrame:
    """Copy the last rows of each block to every later block that starts within ``depth`` rows."""
    reverse_window = Window.partitionBy(*keys, BLOCK).orderBy(*map(desc, blocks.order))
    ranked = blocks.rows.filter(IS_SPLIT).withColumn(
        "_from_end", row_number().over(reverse_window)
    )
    lookahead_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK, desc("_from_end"))
        .rowsBetween(1, depth)
    )
    return (
        ranked.filter(col("_from_end") <= depth)
        .withColumn("_reached", collect_set(BLOCK).over(lookahead_window))
        .withColumn(BLOCK, explode(array_remove("_reached", col(BLOCK))))
        .drop("_from_end", "_reached")
    )
