"""Per-key deduplication, join and aggregation operators that tolerate data skew."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct, when, xxhash64

from quarterwatch.functions.cells import quote_identifier
from quarterwatch.session import task_count

# A key with at least this fraction of the rows is hot, so there are at most 1,000 hot keys.
_HOT_KEY_FRACTION = 0.001


def keep_top_row_per_key(
    df: DataFrame, keys: Sequence[str], ranking_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts highest by ``ranking_cols``. Nulls sort lowest.

    Partial aggregation means each task shuffles one candidate per key, however many duplicates it reads.
    The result has the key and ranking columns and does not depend on input order.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*ranking_cols)).alias("_winner"))
        .select(*keys, "_winner.*")
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table with one row per key, whose size is only known at runtime.

    The rebalance hint forces a stage boundary, so AQE sees the lookup's actual size. AQE broadcasts the
    lookup if it is under the session's threshold, and otherwise shuffles and splits skewed partitions.
    """
    return df.join(lookup.hint("rebalance"), on, how)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    aggregations: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a hot key into a single partition.

    ``aggregations`` maps each output column to ``(F.sum | F.min | F.max, input)``. One pass finds the
    hot keys. Only those are salted, using a hash of ``salt_cols``, and only their partial aggregates are
    merged in a single task. Keys must not be null.
    """
    key_hash_sql = f"xxhash64({', '.join(map(quote_identifier, keys))})"
    hot_hashes = (
        df.selectExpr(f"{key_hash_sql} AS key")
        .freqItems(["key"], _HOT_KEY_FRACTION)
        .first()[0]
    )
    is_hot = expr(
        f"{key_hash_sql} IN ({', '.join(f'{value}L' for value in hot_hashes) or 'NULL'})"
    )
    salt = when(is_hot, pmod(xxhash64(*salt_cols), lit(4 * task_count(df)))).otherwise(
        0
    )
    salted = df.withColumn("_salt", salt)
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregations.items())
    )
    window = Window.partitionBy(*keys)
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_fn(col(name)).over(window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return salted.join(final_aggs, [*keys, "_salt"]).drop("_salt")
