"""Helpers for multi-step corpus jobs: materialized intermediates and salted joins for skewed keys."""

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    split,
    xxhash64,
)

from quarterwatch.session import override_setting, materialize, repartition_small_input
from quarterwatch.sources import catalog

# Rows can hold megabytes, so Parquet must check its buffer size after each row to keep row groups small.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(32 * 2**20),
    "parquet.page.size.row.check.min": "1",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Any key outside the top MAX_HOT_KEYS accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000
MIN_ROWS_PER_SALT = 256


def stored(df: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Materialize ``df`` in shared scratch space and clean up its upstream shuffle files."""
    with override_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df, options=PARQUET_OPTIONS, under=parent_dir)


def append_to_buckets(
    df: DataFrame, folder: str, column: str, num_buckets: int
) -> DataFrame:
    """Like ``stored``, but append to a bucketed scratch folder. Return all rows in the folder after the write."""
    spark = df.sparkSession
    bucketing = catalog.Bucketing(column, num_buckets, [column])
    with override_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        catalog.write_bucketed(
            df, f"{folder}/{uuid.uuid4().hex}", bucketing, PARQUET_OPTIONS
        )
    return catalog.read_folder(
        spark, catalog.ParquetFolder(folder, df.schema.toNullable(), bucketing)
    )


def prepare_for_python_udf(texts: DataFrame) -> DataFrame:
    """Prepare texts for expensive Python UDFs by using all cores and capping Arrow batches at a few megabytes.

    Tasks allocate arrays many times the size of a batch. Spark reads the batch size at execution
    time, so it stays set in the session. A user-configured size is not overridden.
    """
    if texts.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        texts.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    return repartition_small_input(texts)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup with one row per key, salting hot keys with a hash of the ``salt_by`` column.

    Only the lookup rows of hot keys are replicated. ``df`` is read twice, so it should be materialized.
    """
    key_counts = (
        df.groupBy(xxhash64(join_key).alias("hash"))
        .count()
        .filter(col("count") > MIN_ROWS_PER_SALT)
    )
    hot_key_counts = key_counts.orderBy(desc("count")).take(MAX_HOT_KEYS)
    if not hot_key_counts:
        return df.join(lookup, join_key, how)

    max_salts = get_shuffle_partitions(df)
    salt_counts = map_from_arrays(
        _long_array([row["hash"] for row in hot_key_counts]),
        _long_array(
            [
                min(max_salts, math.ceil(row["count"] / MIN_ROWS_PER_SALT))
                for row in hot_key_counts
            ]
        ),
    )
    one_row = df.sparkSession.range(1, numPartitions=1)
    hot_keys = broadcast(one_row.select(explode(salt_counts).alias("_hash", "_salts")))

    def with_salt_count(side: DataFrame) -> DataFrame:
        return (
            side.withColumn("_hash", xxhash64(join_key))
            .join(hot_keys, "_hash", "left")
            .fillna({"_salts": 1})
        )

    salted_df = with_salt_count(df).withColumn(
        "_salt", pmod(xxhash64(salt_by), "_salts")
    )
    replicated_lookup = with_salt_count(lookup).withColumn(
        "_salt", explode(expr("sequence(0, _salts - 1)"))
    )
    return salted_df.join(replicated_lookup, [join_key, "_salt"], how).drop(
        "_hash", "_salts", "_salt"
    )


def _long_array(values: list[int]) -> Column:
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")
