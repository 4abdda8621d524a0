"""Key-based upserts into snapshot tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from quarterwatch.session import estimate_bucket_count, materialize
from quarterwatch.sources.catalog import Bucketing
from quarterwatch.sources.tables import SnapshotTable


def create_bucketed_table(
    table: SnapshotTable, df: DataFrame, keys: Sequence[str]
) -> None:
    """Create the table from ``df``, bucketed by the first key column, if it does not exist."""
    if not table.exists():
        table.replace(df, Bucketing(keys[0], estimate_bucket_count(df), keys))


def upsert(table: SnapshotTable, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update or insert the source rows, one per key, using null-safe key matching.

    Returns each source row with its ``action`` (INSERTED, UPDATED or UNCHANGED) and the ``previous``
    target row. The table is replaced atomically, so an interrupted run loses no data, and repeating
    a merge writes nothing. The full rewrite suits bulk releases; use streaming for small, frequent updates.
    """
    target = table.read()
    columns = target.columns
    bucketing = table.bucketing()
    action = (
        when(col("previous").isNull(), "INSERTED")
        .when(col("previous") == struct(*columns), "UNCHANGED")
        .otherwise("UPDATED")
    )
    joined = _with_matching_row(source, target, keys, "previous")
    changes = materialize(joined.select(*columns, action.alias("action"), "previous"))
    changed_rows = changes.filter("action != 'UNCHANGED'").select(*columns)
    if not changed_rows.isEmpty():
        combined = target.withColumn("_is_new", lit(False)).unionByName(
            changed_rows.withColumn("_is_new", lit(True))
        )
        # The bucketing shuffle also co-locates rows with the same key for the window.
        partitioned = (
            combined.repartition(bucketing.count, bucketing.column)
            if bucketing
            else combined
        )
        flagged = partitioned.withColumn(
            "_has_new", F.max("_is_new").over(Window.partitionBy(*keys))
        )
        table.replace(flagged.filter("_is_new = _has_new").select(*columns), bucketing)
    return changes


def with_actions(
    merged: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``action`` and ``previous`` to every row of a merged table. Rows absent from ``changes`` are marked KEPT."""
    return (
        _with_matching_row(
            merged, changes.select(*keys, "action", "previous"), keys, "_change"
        )
        .select(*merged.columns, "_change.action", "_change.previous")
        .select(
            *merged.columns,
            coalesce("action", lit("KEPT")).alias("action"),
            when(col("action").isNull(), struct(*merged.columns))
            .otherwise(col("previous"))
            .alias("previous"),
        )
    )


def _with_matching_row(
    left: DataFrame, right: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the matching ``right`` row as a struct, or null. It is built after the join so values are shuffled only once."""
    aliases = {column: f"_other_{i}" for i, column in enumerate(right.columns)}
    aliased_right = right.toDF(*aliases.values()).withColumn("_is_found", lit(True))
    joined = left.join(
        aliased_right, [col(key).eqNullSafe(col(aliases[key])) for key in keys], "left"
    )
    matched_row = struct(
        *(col(alias).alias(column) for column, alias in aliases.items())
    )
    return joined.select(
        *left.columns, when(col("_is_found"), matched_row).alias(output_col)
    )
