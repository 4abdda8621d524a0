"""Test revisions, replays and crash recovery. Full backfills are compared with their reference SQL elsewhere."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quarterwatch.plans import silver, statistical
from quarterwatch.session import override_setting
from quarterwatch.streaming import jobs
from tests.compare import assert_same_rows
from tests.rows import (
    BASE_URL,
    make_arrow_table,
    parse_utc,
    make_df,
    make_raw_observation,
    lines,
    get_physical_plan,
    collect_sorted_tuples,
)


@pytest.fixture
def deliver(tmp_path):
    """Provide a helper that writes rows to a job's input directory, processes all available data and returns the result."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_job(job, rows):
        if rows:
            pq.write_table(
                make_arrow_table(job.source, rows),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        job.start(str(input_dir)).awaitTermination()
        return job.result()

    return run_job


def test_revision_retracts_alert_despite_crash_before_write(
    spark, deliver, tmp_path, monkeypatch
):
    def create_job():
        return jobs.AlertStream(spark, str(tmp_path / "state"))

    original = lines("A", [100, 101, 100, 101, 900])
    assert collect_sorted_tuples(
        deliver(create_job(), original), "value", "severity"
    ) == [(900.0, "CRITICAL")]

    def simulate_crash(*_):
        raise InterruptedError

    failing_job = create_job()
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(jobs.ChangeLog, "append", simulate_crash)
        deliver(
            failing_job,
            [make_raw_observation("A", 2001, "Q01", 100, released="2024-05-01")],
        )
    assert collect_sorted_tuples(failing_job.result(), "value") == [(900.0,)]
    assert collect_sorted_tuples(deliver(create_job(), [])) == []
    assert collect_sorted_tuples(deliver(create_job(), original)) == []


def test_incremental_batch_writes_only_changes_without_reading_previous_output(
    spark, deliver, tmp_path, monkeypatch
):
    job = jobs.ScoreStream(spark, str(tmp_path / "state"), state_partitions=2)
    history = [
        row
        for series in range(600)
        for row in lines(f"S{series}", [step * series % 7 for step in range(20)])
    ]
    deliver(job, history)
    initial_files = set(job.log.history().inputFiles())

    incoming_rows = [
        make_raw_observation(f"S{series}", 2005, "Q01", 50)
        for series in range(0, 600, 10)
    ] + history[:500]
    with monkeypatch.context() as patch:
        patch.delattr(jobs.ChangeLog, "history")
        patch.setattr(job, "result", lambda: None)
        deliver(job, incoming_rows)
    assert job.log.history().filter("batch = 1").count() == 60 and initial_files < set(
        job.log.history().inputFiles()
    )
    expected = statistical.anomaly_scores(
        silver.clean_observations(make_df(spark, job.source, history + incoming_rows))
    )
    assert_same_rows(job.result(), expected)


def test_latest_file_version_is_used_even_if_empty_or_load_is_interrupted(
    spark, tmp_path, monkeypatch
):
    job = jobs.ReplacedFileStream(spark, str(tmp_path), state_partitions=2)

    def ingest(*fetches):
        rows = [
            (day, url, "x", parse_utc(f"2025-01-0{day}"), None, status, None, body)
            for day, url, status, body in fetches
        ]
        job.catch_up(job.land_copies(make_df(spark, job.source, rows)))
        return collect_sorted_tuples(job.result(), "source_url", "value")

    assert ingest((2, "a", 200, "value\n1\n1"), (3, "b", 200, "value\n2")) == [
        ("a", "1"),
        ("a", "1"),
        ("b", "2"),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(jobs.ChangeLog, "append")
        ingest((4, "a", 200, "value\n3"), (5, "b", 200, ""))
    assert job.result().count() == 3
    assert ingest((1, "b", 200, "value\nolder"), (6, "a", 500, "value\nfailed")) == [
        ("a", "3")
    ]


def test_in_progress_input_files_are_ignored(spark, deliver, tmp_path):
    make_df(spark, "observations_raw", lines("unfinished", [1])).write.parquet(
        f"{tmp_path}/inbox/_draft"
    )
    job = jobs.ObservationStream(spark, str(tmp_path / "state"))
    assert collect_sorted_tuples(deliver(job, lines("A", [1])), "series_id") == [("A",)]


def test_revision_updates_best_year(spark, deliver, tmp_path):
    job = jobs.BestYearStream(spark, str(tmp_path / "state"))
    assert collect_sorted_tuples(deliver(job, lines("A", [1, 1, 1, 1, 9]))) == [
        ("A", 2001, 9.0, 1)
    ]
    assert collect_sorted_tuples(
        deliver(job, [make_raw_observation("A", 2001, "Q01", 2, released="2024-05-01")])
    ) == [("A", 2000, 4.0, 4)]


def test_late_audit_rows_are_counted_exactly_once_across_batches(
    spark, deliver, tmp_path
):
    def make_attempt(timestamp, status="FAILED"):
        return (
            "pr.a",
            f"{BASE_URL}pr.a",
            None,
            parse_utc(timestamp),
            None,
            status,
            None,
            None,
            "1" * 20,
        )

    job = jobs.IngestionHealthStream(spark, str(tmp_path / "state"))
    deliver(
        job,
        [
            make_attempt("2022-01-31T23:00"),
            make_attempt("2022-01-31T23:59"),
            make_attempt("2025-01-01", "SUCCESS"),
        ],
    )
    assert collect_sorted_tuples(
        deliver(
            job, [make_attempt("2022-01-31T23:00"), make_attempt("2022-01-31T23:30")]
        )
    ) == [
        (parse_utc("2022-01-31T23:00"), 3, 3, 1.0, True),
        (parse_utc("2025-01-01"), 1, 0, 0.0, False),
    ]
    assert collect_sorted_tuples(
        job.log.history().filter("batch = 1"), "hour_start"
    ) == [(parse_utc("2022-01-31T23:00"),)]


def count_state_rows(job) -> int:
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    with override_setting(job.spark, provider_key, jobs._STATE_SETTINGS[provider_key]):
        return (
            job.spark.read.format("statestore").load(f"{job.root}/checkpoint").count()
        )


def test_series_share_state_groups_that_survive_restart_with_different_partition_count(
    spark, deliver, tmp_path
):
    initial_job, resumed_job = (
        jobs.BestYearStream(spark, str(tmp_path / "state"), partitions)
        for partitions in (1, 3)
    )
    deliver(
        initial_job,
        [row for series in range(1000) for row in lines(f"S{series}", [series, 1])],
    )
    best_years = deliver(
        resumed_job,
        [
            make_raw_observation(f"S{series}", 2000, "Q03", 5)
            for series in range(0, 1000, 2)
        ],
    )
    assert collect_sorted_tuples(best_years) == sorted(
        (f"S{series}", 2000, *((series + 1.0, 2) if series % 2 else (series + 6.0, 3)))
        for series in range(1000)
    )
    assert count_state_rows(resumed_job) <= 128


@pytest.mark.parametrize("job_type", [jobs.AlertStream, jobs.ScoreStream])
def test_change_detection_does_not_shuffle_quarterly_rows(
    spark, deliver, tmp_path, monkeypatch, job_type
):
    plans, original_append = [], jobs.ChangeLog.append

    def capture_plan_and_append(log, df, batch_id):
        plans.append(get_physical_plan(df))
        original_append(log, df, batch_id)

    monkeypatch.setattr(jobs.ChangeLog, "append", capture_plan_and_append)
    actual = deliver(
        job_type(spark, str(tmp_path / "state"), 2),
        lines("A", [100, 101, 100, 101, 900]),
    )
    assert collect_sorted_tuples(actual.filter("severity = 'CRITICAL'"), "value") == [
        (900.0,)
    ]
    assert set(re.findall(r"Exchange hashpartitioning\(.*\), (\w+)", plans[0])) == {
        "REPARTITION_BY_NUM"
    }


def test_observations_share_state_groups_and_only_changed_rows_are_logged(
    spark, deliver, tmp_path
):
    job = jobs.ObservationStream(spark, str(tmp_path / "state"), state_partitions=1)
    history = [
        row for series in range(300) for row in lines(f"S{series}", [1, 2])
    ] + lines("", [7], released=None)
    deliver(job, history)
    upserts = [
        make_raw_observation("S1", 2000, "Q01", 1, ""),
        make_raw_observation("S2", 2000, "Q01", 0, released="2024-03-01"),
        *lines("", [-1]),
    ]
    upserts += [
        make_raw_observation("S3", 2000, "Q01", 1, "\U0001f600"),
        make_raw_observation("new", -5, "", 3, released=None),
    ]
    ignored_rows = [
        make_raw_observation("S3", 2000, "Q01", 1, "\uffff"),
        make_raw_observation("S4", 2000, "Q01", 9, released=None),
        *history,
    ]
    actual = deliver(job, upserts + ignored_rows)
    expected = silver.deduplicate_observations(
        silver.parse_valid_observations(
            make_df(spark, job.source, upserts + ignored_rows)
        )
    )
    assert_same_rows(actual, silver.classify_periods(expected, "released_at"))
    assert job.log.history().filter("batch = 1").count() == len(upserts)
    assert count_state_rows(job) <= 128
