import pyarrow.parquet as pq
import pytest

from quarterwatch.maintenance import compaction, queries
from quarterwatch.maintenance.archive import ObservationArchive
from quarterwatch.maintenance.upsert import create_bucketed_table, upsert, with_actions
from quarterwatch.session import input_bytes
from quarterwatch.sources.raw_tables import read_table
from quarterwatch.sources.tables import SnapshotTable
from quarterwatch.streaming.jobs import ScoreStream
from tests.compare import DuckDbOracle, assert_same_rows
from tests.rows import make_df, get_physical_plan, collect_sorted_tuples


def test_upsert_matches_null_keys_and_rerun_is_noop(spark, tmp_path):
    schema = "key string, text string"
    table = SnapshotTable(spark, str(tmp_path))
    create_bucketed_table(
        table,
        make_df(spark, schema, [(None, "old"), ("kept", "x"), ("same", None)]),
        ["key"],
    )
    incoming_df = make_df(spark, schema, [(None, None), ("same", None), ("added", "y")])
    changes_df = upsert(table, incoming_df, ["key"])
    assert collect_sorted_tuples(
        with_actions(table.read(), changes_df, ["key"]),
        "key",
        "text",
        "action",
        "previous.text AS old",
    ) == [
        (None, None, "UPDATED", "old"),
        ("added", "y", "INSERTED", None),
        ("kept", "x", "KEPT", "x"),
        ("same", None, "UNCHANGED", None),
    ]
    version = table.version()
    assert set(
        collect_sorted_tuples(upsert(table, incoming_df, ["key"]), "action")
    ) == {("UNCHANGED",)}
    assert table.version() == version


def test_series_upsert_matches_reference_merge(spark, data_dir, sql, tmp_path):
    pq.write_table(
        sql("SELECT * EXCLUDE (source_url) FROM bronze_series"),
        tmp_path / "series_raw.parquet",
    )
    for name in ("sector_raw", "class_raw", "measure_raw"):
        pq.write_table(sql[name], tmp_path / f"{name}.parquet")
    existing, incoming = (
        {
            row["series_id"]: tuple(row.values())
            for row in oracle["silver_series"].to_pylist()
        }
        for oracle in (sql, DuckDbOracle(tmp_path))
    )
    expected = {key: (*row, "KEPT") for key, row in existing.items()}
    for key, row in incoming.items():
        expected[key] = (
            *row,
            (
                "INSERTED"
                if key not in existing
                else "UNCHANGED" if existing[key] == row else "UPDATED"
            ),
        )
    merged = collect_sorted_tuples(queries.series_upsert(spark, data_dir))
    assert len(merged) == len(expected) and set(merged) == set(expected.values())


@pytest.fixture
def archive(spark, data_dir, tmp_path):
    raw_df = read_table(spark, data_dir, "observations_raw")
    fragmented_archive = ObservationArchive(spark, str(tmp_path))
    fragmented_archive.append(raw_df.repartition(4))
    fragmented_archive.append(raw_df)
    return fragmented_archive


def test_compaction_preserves_rows_expires_old_files_and_is_idempotent(
    archive, tmp_path
):
    expected = archive.read().toArrow()
    assert set(
        collect_sorted_tuples(
            archive.compact(expire=True), "files_before", "files_after"
        )
    ) == {(5, 1)}
    assert_same_rows(archive.read(), expected)
    files = sorted(tmp_path.rglob("*.parquet"))
    assert len(files) == len(archive.years())
    assert set(
        collect_sorted_tuples(archive.compact(), "files_before", "files_after")
    ) == {(1, 1)}
    assert sorted(tmp_path.rglob("*.parquet")) == files


def test_compaction_merges_small_files_and_skips_large_files(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(
        spark.range(0, 40_000, numPartitions=20).selectExpr("md5(string(id)) AS text")
    )
    table_bytes = input_bytes(table.read())
    assert compaction.compact(table, table_bytes * 2 // 5) == (20, 3)
    compacted_version = table.version()
    assert compaction.compact(table, table_bytes * 11 // 20) == (3, 3)
    assert (table.version(), table.read().count()) == (compacted_version, 40_000)


def test_append_during_compaction_is_not_lost(archive, monkeypatch):
    row_count = archive.read().count()

    def simulate_concurrent_append(df, *_):
        archive.append(df)
        return df

    monkeypatch.setattr(compaction, "_one_task_per_file", simulate_concurrent_append)
    with pytest.raises(compaction.CompactionError):
        archive.compact()
    assert archive.read().count() == 2 * row_count


def test_compaction_that_changes_rows_is_not_committed(archive, monkeypatch):
    files = set(archive.read().inputFiles())
    monkeypatch.setattr(
        compaction,
        "_one_task_per_file",
        lambda df, *_: df.fillna("", ["footnote_codes"]),
    )
    with pytest.raises(compaction.CompactionError):
        archive.compact()
    assert set(archive.read().inputFiles()) == files


def test_upsert_merge_and_bucketing_share_one_shuffle(
    spark, tmp_path, monkeypatch, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    schema = "key string, part int, text string"
    keys = ["key", "part"]
    plans = []
    table = SnapshotTable(spark, str(tmp_path))
    create_bucketed_table(
        table, make_df(spark, schema, [("a", 1, "kept"), ("a", None, "old")]), keys
    )
    original_replace = table.replace

    def capture_plan_and_replace(df, bucketing):
        plans.append(get_physical_plan(df))
        original_replace(df, bucketing)

    monkeypatch.setattr(table, "replace", capture_plan_and_replace)
    upsert(table, make_df(spark, schema, [("a", None, "new")]), keys)
    assert collect_sorted_tuples(table.read()) == [("a", None, "new"), ("a", 1, "kept")]
    assert plans[0].count("Exchange ") == 1
