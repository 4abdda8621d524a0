"""Test landing files, reading landed files, and publishing tables."""

import pytest
from pyspark.errors import PySparkException
from quarterwatch.sources.catalog import Bucketing
from quarterwatch.sources.filesystem import Location
from quarterwatch.sources.tables import SnapshotTable
from tests.rows import make_df, get_physical_plan


def create_file_responses(spark, body_by_url: dict[str, str]):
    return make_df(
        spark,
        "file_responses",
        [(url, url.rpartition("/")[2], 200, body) for url, body in body_by_url.items()],
    )


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(3), run_id="first")
    first_snapshot = table.read()
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).filter("assert_true(id < 8) IS NULL"), run_id="second"
        )
    assert (table.run_id(), table.read().count()) == ("first", 3)

    table.replace(spark.range(5), run_id="third")
    assert (first_snapshot.count(), table.read().count()) == (3, 5)
    assert len(table.unused_folders()) == 2
    assert not any(
        folder in file
        for folder in table.unused_folders()
        for file in table.read().inputFiles()
    )


def test_bucketing_is_preserved_on_read_and_leaves_no_catalog_entry(spark, tmp_path):
    tables_before = spark.catalog.listTables()
    SnapshotTable(spark, str(tmp_path / "it's here")).replace(
        spark.range(50), Bucketing("id", 3, ["id"])
    )
    grouped = (
        SnapshotTable(spark, str(tmp_path / "it's here")).read().groupBy("id").count()
    )
    assert len(grouped.collect()) == 50
    assert "Exchange" not in get_physical_plan(grouped)
    assert spark.catalog.listTables() == tables_before


def test_republishing_keeps_one_pointer_file_and_expires_only_own_snapshots(
    spark, tmp_path
):
    (tmp_path / "data-000001-of-an-earlier-run").mkdir()
    table = SnapshotTable(spark, str(tmp_path))
    for row_count in (1, 2, 3):
        table.replace(spark.range(row_count))
    table.expire()
    assert table.read().count() == 3
    assert table.unused_folders() == [f"{tmp_path}/data-000001-of-an-earlier-run"]
    assert [path.name for path in tmp_path.iterdir() if path.is_file()] == [
        "_current.json"
    ]


def test_rename_over_overwrites_existing_file(spark, tmp_path):
    for name in ("old", "new"):
        (tmp_path / name).write_text(name)
    Location(spark, f"{tmp_path}/old")._rename_over(
        Location(spark, f"{tmp_path}/new")._path
    )
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "old": "new"
    }
