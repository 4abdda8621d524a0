"""Exact ranks and quantiles within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    row_number,
    struct,
    when,
)

from quarterwatch.operators.blocks import (
    BLOCK,
    IS_SPLIT,
    split_into_blocks,
    drop_block_columns,
)
from quarterwatch.session import materialize


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rows_per_block: int | None = None,
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group in ascending order, and ``group_size``.

    Large groups are ranked per block, then offset by the row count of the preceding blocks.
    The input is scanned several times, so it should be materialized.
    """
    blocks = split_into_blocks(df, keys, order_by, rows_per_block)
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(*blocks.order)
    unbounded_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = blocks.rows.withColumns(
        {
            "rank": row_number().over(block_window).cast("long"),
            "group_size": count("*").over(unbounded_window),
        }
    )
    if not blocks.any_cut:
        return drop_block_columns(ranked)

    group_window = Window.partitionBy("_group")
    # One row per block of a split group: at most twice the number of split points, which is bounded.
    offsets = (
        blocks.rows.filter(IS_SPLIT)
        .groupBy(struct(*keys).alias("_group"), BLOCK)
        .count()
        .select(
            "_group",
            BLOCK,
            (F.sum("count").over(group_window.orderBy(BLOCK)) - col("count")).alias(
                "_rows_before"
            ),
            F.sum("count").over(group_window).alias("_rows_in_group"),
        )
    )
    globally_ranked = (
        ranked.withColumn("_group", struct(*keys))
        .join(broadcast(offsets), ["_group", BLOCK], "left")
        .withColumn("rank", expr("rank + coalesce(_rows_before, 0)"))
        .withColumn("group_size", coalesce("_rows_in_group", "group_size"))
    )
    return drop_block_columns(
        globally_ranked.drop("_group", "_rows_before", "_rows_in_group")
    )


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    offsets: Mapping[str, int],
) -> DataFrame:
    """Add ``rank`` and, for each named offset, a struct of the row at that offset in the group, or null.

    Equivalent to ``lead`` and ``lag`` for groups of any size. The input should be materialized and have no null keys.
    """
    joined = ranked = materialize(with_rank(df, keys, order_by).drop("group_size"))
    for name, offset in offsets.items():
        shifted = ranked.select(
            *keys, (col("rank") - offset).alias("rank"), struct(*df.columns).alias(name)
        )
        joined = joined.join(shifted, [*keys, "rank"], "left")
    return joined


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    tie_break: Sequence[str] = (),
    rows_per_block: int | None = None,
) -> DataFrame:
    """Return ``group_size`` and each named quantile per group, taken at rank ``ceil(probability * group_size)``.

    Values must not be null. ``tie_break`` columns allow a run of equal values to be split across tasks.
    """
    ranked = with_rank(
        df.select(*keys, value_col, *tie_break),
        keys,
        [value_col, *tie_break],
        rows_per_block,
    )
    target_ranks = {
        name: expr(f"greatest(ceil({p!r}D * group_size), 1)")
        for name, p in probabilities.items()
    }
    return (
        ranked.filter(col("rank").isin(*target_ranks.values()))
        .groupBy(*keys, "group_size")
        .agg(
            *(
                F.max(when(col("rank") == rank, col(value_col))).alias(name)
                for name, rank in target_ranks.items()
            )
        )
    )
