"""Compaction of the small files created by appends into fewer, larger files."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright, xxhash64

from quarterwatch.functions.cells import quote_identifier
from quarterwatch.session import input_bytes
from quarterwatch.sources.tables import SnapshotTable

TARGET_FILE_BYTES = 128 * 2**20


class CompactionError(RuntimeError):
    """The compacted files do not match the table's rows and were not committed."""


def read_with_appends(table: SnapshotTable) -> DataFrame:
    """Read the table's current snapshot, including subdirectories added by later appends."""
    snapshot = table.contents()
    return table.spark.read.schema(snapshot.schema).parquet(
        snapshot.path, recursiveFileLookup=True
    )


def compact(
    table: SnapshotTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> tuple[int, int]:
    """Rewrite a table into files of about the target size, and return the file counts before and after.

    Tables whose files average at least half the target are skipped to avoid repeatedly rewriting old
    data. The new files are verified against a fresh read of the table, then replace it atomically.
    """
    df = read_with_appends(table)
    num_files = len(df.inputFiles())
    total_bytes = input_bytes(df)
    target_num_files = math.ceil(total_bytes / target_file_bytes)
    if (
        target_num_files >= num_files
        or total_bytes / num_files >= target_file_bytes / 2
    ):
        return num_files, num_files

    def verify_checksum(compacted: DataFrame) -> None:
        before, after = (
            _compute_table_checksum(read_with_appends(table))
            .union(_compute_table_checksum(compacted))
            .collect()
        )
        if before != after:
            raise CompactionError(
                f"Compacting {table.path} would change its rows: {before} and {after} differ"
            )

    table.replace(_one_task_per_file(df, target_num_files), verify=verify_checksum)
    return num_files, len(table.read().inputFiles())


def _one_task_per_file(df: DataFrame, num_files: int) -> DataFrame:
    """Repartition into one partition per output file, keeping runs of adjacent rows together to preserve compression."""
    return df.repartition(
        num_files,
        xxhash64("_metadata.file_path", shiftright("_metadata.row_index", 10)),
    )


def _compute_table_checksum(df: DataFrame) -> DataFrame:
    """Return an order-independent checksum: the row count and the sum of row hashes."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(
        f"{quote_identifier(name)}, {quote_identifier(name)} IS NULL"
        for name in df.columns
    )
    return df.selectExpr(
        "count(*) AS row_count",
        f"sum(CAST(xxhash64({hash_args}) AS DECIMAL(38))) AS hash_total",
    )
