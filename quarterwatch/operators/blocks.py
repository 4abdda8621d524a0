"""Split skewed groups into ordered blocks so that no window partition holds all rows of a hot key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from quarterwatch.session import materialize

BLOCK = "_block"
IS_SPLIT = "_is_cut"
_COPY = "_copy"

MIN_BLOCK_ROWS = 1_000
MAX_BLOCK_ROWS = 5_000_000
# Approximate cap on the boundaries collected and broadcast. Block size grows with the input to stay within it.
MAX_BOUNDARIES = 100_000
SAMPLES_PER_BLOCK = 32


@dataclass(frozen=True)
class Blocks:
    """Rows tagged with a BLOCK id, increasing in each group's sort order, and an IS_SPLIT flag for the group."""

    rows: DataFrame
    order: tuple[str, ...]
    any_cut: bool


def split_into_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_rows: int | None = None,
) -> Blocks:
    """Split every group with more than about ``block_rows`` rows into contiguous ranges of ``order_by``.

    Boundaries are chosen by sampling, which affects only load balancing, never the results.
    The input is scanned several times, so it should be a materialized table or a cheap view of one.
    """
    row_count = df.count()
    if block_rows is None:
        rows_per_task = row_count // (
            4 * df.sparkSession.sparkContext.defaultParallelism
        )
        block_rows = min(max(rows_per_task, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS)
    block_rows = max(block_rows, row_count // MAX_BOUNDARIES + 1)

    boundaries = _sample_block_boundaries(df, keys, order_by, block_rows)
    boundaries_arrow = boundaries.toArrow() if row_count > block_rows else None
    if not boundaries_arrow:
        return Blocks(
            df.withColumns({BLOCK: lit(0), IS_SPLIT: lit(False)}),
            tuple(order_by),
            any_cut=False,
        )
    if any(boundaries_arrow["_has_ties"].to_pylist()):
        # Rows with equal sort keys fill whole blocks. Add a materialized row id as a tiebreaker to split them.
        with_row_ids = materialize(df.withColumn(_COPY, monotonically_increasing_id()))
        return split_into_blocks(with_row_ids, keys, [*order_by, _COPY], block_rows)

    boundary_lookup = df.sparkSession.createDataFrame(
        boundaries_arrow, boundaries.schema
    ).select("_group", "_cuts")
    joined = df.withColumn("_group", struct(*keys)).join(
        broadcast(boundary_lookup), "_group", "left"
    )
    assigned = _assign_block_ids(
        joined, max(boundaries_arrow["_cut_count"].to_pylist())
    )
    flagged = assigned.withColumn(IS_SPLIT, col("_cuts").isNotNull()).drop(
        "_group", "_cuts"
    )
    return Blocks(flagged, tuple(order_by), any_cut=True)


def split_skewed_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_rows: int | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups that fit in one task, and the rows of skewed groups (None if there are none)."""
    blocks = split_into_blocks(df, keys, order_by, block_rows)
    if not blocks.any_cut:
        return df, None
    regular_df = blocks.rows.filter(~col(IS_SPLIT))
    skewed_df = blocks.rows.filter(IS_SPLIT)
    return drop_block_columns(regular_df), materialize(drop_block_columns(skewed_df))


def drop_block_columns(df: DataFrame) -> DataFrame:
    return df.drop(BLOCK, IS_SPLIT, _COPY)


def _sample_block_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], block_rows: int
) -> DataFrame:
    """Sample the sort keys at which new blocks start, in ascending order, for each oversized group."""
    stride = min(SAMPLES_PER_BLOCK, block_rows)
    row_number = F.row_number().over(Window.partitionBy("_group").orderBy("_position"))
    return (
        df.sample(stride / block_rows, seed=0)
        .select(struct(*keys).alias("_group"), struct(*order_by).alias("_position"))
        .withColumn("_place", row_number)
        .filter(col("_place") % stride == 0)
        .groupBy("_group")
        .agg(
            sort_array(collect_set("_position")).alias("_cuts"),
            count("*").alias("_cut_count"),
        )
        .withColumn("_has_ties", size("_cuts") < col("_cut_count"))
    )


def _assign_block_ids(df: DataFrame, max_boundary_count: int) -> DataFrame:
    """Set BLOCK to the number of boundaries at or before each row, by binary search with one projection per step."""
    order_by = df.schema["_cuts"].dataType.elementType.fieldNames()
    assigned = df.withColumns({BLOCK: lit(0), "_position": struct(*order_by)})
    for bit in reversed(range(max_boundary_count.bit_length())):
        boundary_reached = f"get(_cuts, {BLOCK} + {2**bit - 1}) <= _position"
        assigned = assigned.withColumn(
            BLOCK, expr(f"{BLOCK} + IF({boundary_reached}, {2**bit}, 0)")
        )
    return assigned.drop("_position")
