"""Spark session setup, shared scratch storage and partition sizing utilities."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Executor, Future
from contextlib import AbstractContextManager, ExitStack, contextmanager
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quarterwatch.sources import catalog
from quarterwatch.sources.filesystem import Location

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allows tables bucketed by series to be joined on (series, year, period) without a shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.ui.enabled": "false",
}
# Makes Spark delete a write's shuffle files as soon as the write finishes.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Target compressed input size per task.
BYTES_PER_TASK = 16 * 2**20
# An observation takes about 4 bytes in a raw file, but over 100x that as a scored row during a sort.
BYTES_PER_BUCKET = 2 * 2**20
# Compressed size of about a million observations in a file split and in a shuffle partition, respectively.
BYTES_PER_SPLIT = 4 * 2**20
BYTES_PER_SHUFFLE_PARTITION = 16 * 2**20
# Spark's default maximum number of buckets per table.
MAX_TASKS = 100_000

# Maps (session, setting) to a reference count and the ExitStack that restores the original value.
_shared_overrides: dict[tuple[SparkSession, str], tuple[int, ExitStack]] = {}
_OVERRIDES_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("quarterwatch").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_run_id() -> str:
    """Return the current UTC timestamp as 20 digits, so that run IDs sort by start time."""
    return datetime.now(UTC).strftime("%Y%m%d%H%M%S%f")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which all executors share."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarterwatch-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame,
    partition_by: str | None = None,
    bucket_by: str | None = None,
    options: Mapping[str, str] | None = None,
    under: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it is computed once and survives executor loss.

    The output can be either partitioned (for filters) or bucketed (for aggregations and joins).
    ``options`` are passed to the Parquet writer. The output is deleted on application exit, or
    earlier with the ``temporary_folder`` passed as ``under``. By default, ``buckets`` is
    estimated from the size of the DataFrame's sources, counting each source once per scan.
    """
    spark = df.sparkSession
    folder = (
        f"{under}/{uuid.uuid4().hex}"
        if under
        else new_scratch_path(spark, "intermediate")
    )
    bucketing = (
        catalog.Bucketing(bucket_by, buckets or estimate_bucket_count(df), [bucket_by])
        if bucket_by
        else None
    )
    if bucketing:
        catalog.write_bucketed(df, folder, bucketing, options)
    else:
        df.write.options(**(options or {})).parquet(folder, partitionBy=partition_by)
    if not under:
        Location(spark, folder).remove_on_exit()
    return catalog.read_folder(
        spark, catalog.ParquetFolder(folder, df.schema.toNullable(), bucketing)
    )


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch folder for a job's intermediate results, and delete it on exit."""
    folder = new_scratch_path(spark, "interim")
    try:
        yield folder
    finally:
        Location(spark, folder).remove()


@contextmanager
def override_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def override_shared_setting(
    spark: SparkSession, key: str, value: str | int
) -> Iterator[None]:
    """Reference-counted ``override_setting`` for concurrent jobs that set the same value. The last to exit restores it."""
    with _OVERRIDES_LOCK:
        ref_count, exit_stack = _shared_overrides.get((spark, key), (0, ExitStack()))
        if not ref_count:
            exit_stack.enter_context(override_setting(spark, key, value))
        _shared_overrides[spark, key] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _OVERRIDES_LOCK:
            ref_count, exit_stack = _shared_overrides.pop((spark, key))
            if ref_count > 1:
                _shared_overrides[spark, key] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to a few tasks per core, instead of one task per directory."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return override_setting(
        spark,
        key,
        min(int(spark.conf.get(key)), 2 * spark.sparkContext.defaultParallelism),
    )


def input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's sources, excluding those whose size is unknown to Spark."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(leaves.apply(index).computeStats().sizeInBytes())
        for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < 2**62)


def task_count(df: DataFrame, bytes_per_task: int | None = None) -> int:
    """Estimate a task count from the input size, with at least one task per core."""
    return compute_task_count(
        df.sparkSession, input_bytes(df), bytes_per_task or BYTES_PER_TASK
    )


def compute_task_count(spark: SparkSession, total_size: int, size_per_task: int) -> int:
    """Return the number of tasks needed for ``total_size``, with at least one task per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        min(MAX_TASKS, math.ceil(total_size / size_per_task)),
    )


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate a bucket count that lets each bucket be sorted in memory, even in the widest downstream table."""
    return task_count(df, BYTES_PER_BUCKET)


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the input is small enough to sort in a single task."""
    return input_bytes(df) <= BYTES_PER_SPLIT


def tune_partition_sizes(df: DataFrame) -> None:
    """Target about a million rows per scan and shuffle partition for large, highly compressed input.

    Spark sizes partitions by compressed bytes, which would leave each task about 30 million observations to sort.
    These settings are read at execution time, so they stay set in the session. Partition counts only
    increase, a user-configured advisory size is preserved, and small input leaves all settings unchanged.
    """
    conf = df.sparkSession.conf
    num_tasks = task_count(df, BYTES_PER_SPLIT)
    if num_tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return
    default_counts = {
        "spark.sql.files.minPartitionNum": conf.get(
            "spark.sql.leafNodeDefaultParallelism", "1"
        ),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": conf.get(
            "spark.sql.shuffle.partitions"
        ),
    }
    for key, default in default_counts.items():
        if int(conf.get(key, default)) < num_tasks:
            conf.set(key, num_tasks)
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if conf.get(advisory_size_key, None) is None:
        conf.set(advisory_size_key, BYTES_PER_SHUFFLE_PARTITION)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a few small files across all cores before expensive per-row work. Return other input unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if task_count(df) == num_cores and len(df.inputFiles()) < num_cores
        else df
    )


def submit(pool: Executor, spark: SparkSession, func: Callable, *args) -> Future:
    """Run Spark actions on another thread, inheriting the caller's job group and scheduler pool."""
    return pool.submit(inheritable_thread_target(spark)(func), *args)
