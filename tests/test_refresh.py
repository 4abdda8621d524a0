"""Test warehouse writes, resuming interrupted refreshes, and output validation."""

import shutil

import pyarrow.parquet as pq
import pytest
from quarterwatch.sources.catalog import Bucketing, write_bucketed
from quarterwatch.sources.tables import SnapshotTable


def test_measures_compress_better_in_published_tables_than_scratch_tables(
    spark, tmp_path
):
    change_expr = "round(100 + 3 * randn(1), 3) - round(100 + 3 * randn(2), 3)"
    df = spark.range(200_000).selectExpr("id", f"{change_expr} AS measure")
    bucketing = Bucketing("id", 1, ["id"])
    table = SnapshotTable(spark, str(tmp_path / "published"))
    write_bucketed(df, str(tmp_path / "scratch"), bucketing)
    table.replace(df, bucketing)

    def get_compressed_measure_size(folder):
        (file,) = (tmp_path / folder).rglob("*.parquet")
        return pq.read_metadata(file).row_group(0).column(1).total_compressed_size

    assert get_compressed_measure_size(
        "published"
    ) < 0.95 * get_compressed_measure_size("scratch")
    assert table.read().toArrow().sort_by("id").columns == df.toArrow().columns
