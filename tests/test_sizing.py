"""Test that per-task memory, shuffle volume and storage stay proportionate as input size grows."""

import math
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from quarterwatch import session
from quarterwatch.models import decomposition
from quarterwatch.plans import silver
from quarterwatch.sources import catalog
from quarterwatch.sources.raw_tables import RawTables
from tests.rows import (
    make_df,
    make_raw_observation,
    lines,
    get_physical_plan,
    collect_sorted_tuples,
    write_tables,
)
from tests.test_bucketed_cleaning import get_shuffle_keys

ESTIMATED_SIZE_BYTES = 40 * 2**20


@pytest.fixture
def large(spark, monkeypatch):
    """Return an isolated session, with size estimates patched so that every input is treated as large."""
    monkeypatch.setattr(session, "input_bytes", lambda _: ESTIMATED_SIZE_BYTES)
    return spark.newSession()


def test_large_input_increases_scan_and_shuffle_partitions(large, data_dir):
    large.conf.set("spark.sql.files.openCostInBytes", "1")
    cleaned = silver.clean_observations(RawTables(large, data_dir)["observations_raw"])
    assert ", 10), ENSURE_REQUIREMENTS" in get_physical_plan(cleaned)
    assert RawTables(large, data_dir)["observations_raw"].rdd.getNumPartitions() >= 10


def test_explicit_partition_sizes_and_higher_counts_are_preserved(large, data_dir):
    large.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
    large.conf.set("spark.sql.files.minPartitionNum", "500")
    large.conf.set("spark.sql.shuffle.partitions", "500")
    conf_before = large.conf.getAll
    silver.clean_observations(RawTables(large, data_dir)["observations_raw"])
    assert large.conf.getAll == conf_before


def test_small_input_leaves_config_unchanged(spark, data_dir):
    conf_before = spark.conf.getAll
    silver.clean_observations(RawTables(spark, data_dir)["observations_raw"])
    assert spark.conf.getAll == conf_before


def test_hp_filter_does_not_pad_entire_batch_to_longest_series():
    series_values = [np.arange(800.0) ** 2, *[np.array([1.0, 4.0, 2.0, 8.0])] * 10_000]
    tracemalloc.start()
    try:
        cycles = decomposition._compute_hp_cycles(series_values, 1600.0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20 * 2**20
    assert len(cycles) == len(series_values) and np.array_equal(cycles[1], cycles[-1])


def test_only_skewed_bucket_of_large_input_is_shuffled_twice(large, monkeypatch):
    monkeypatch.setattr(silver, "MAX_BUCKET_ROWS", 100)
    hot_key_rows = [
        make_raw_observation("hot" + " " * (value % 5), 2020, "Q01", value)
        for value in range(101)
    ]
    other_rows = [
        *lines("quiet", [1, 2]) * 2,
        make_raw_observation(None, 2020, "Q01", 3),
        make_raw_observation("", 2020, "Q01", 4, released=None),
    ]
    cleaned = silver.clean_observations_bucketed(
        make_df(large, "observations_raw", hot_key_rows + other_rows)
    )
    assert get_shuffle_keys(cleaned) == [["series_id"], list(silver.OBSERVATION_KEY)]
    assert collect_sorted_tuples(cleaned, "series_id", "value") == [
        ("", 4.0),
        ("hot", 100.0),
        ("quiet", 1.0),
        ("quiet", 2.0),
    ]


def scan_stage_sorts_or_aggregates(df):
    """Return whether the stage containing the first file scan also sorts or aggregates."""
    return bool(
        re.search(
            "Sort|Aggregate",
            get_physical_plan(df).split("FileScan")[0].rpartition("Exchange")[2],
        )
    )


@pytest.fixture
def reprinted(tmp_path, monkeypatch):
    """Write tables with one row group whose releases and exact duplicates each exceed the per-task sort limit."""
    monkeypatch.setattr(silver, "MAX_BUCKET_ROWS", 400)
    # Synthetic data that deliberately includes null, whitespace-padded and unparseable values.
    rows = [
        *lines("quiet", [1, 2]) * 2,
        make_raw_observation(None, 2020, "Q01", 3),
        make_raw_observation("hot", 2020, "Q01", "n/a"),
    ]
    rows += [make_raw_observation("hot ", 2000, "Q05", 4, released=None)] * 500
    rows += [
        make_raw_observation("hot", 2001, "Q05", value, footnote)
        for value, footnote in [(5, None), (5, "P"), (5, "R"), (4, "X")]
    ]
    for day in range(1, 29):
        rows += lines(
            "hot",
            [(step * step + day) % 23 for step in range(32)],
            released=f"2024-02-{day:02d}",
        )
    return write_tables(tmp_path / "tables", {"observations_raw": rows})


def get_max_partition_row_count(df):
    return (
        df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


@pytest.fixture
def many_series(tmp_path, monkeypatch):
    """Write tables with one series row group whose IDs, versions and exact duplicates each exceed the per-task sort limit."""
    monkeypatch.setattr(silver, "MAX_BUCKET_ROWS", 400)
    # Synthetic data that deliberately includes null, whitespace-padded and unparseable values.
    end_periods = [(f"S{i}", "2020", "Q04") for i in range(900)]
    end_periods += [
        (series_id, str(year), "Q01")
        for series_id in ("hot ", None)
        for year in range(1500, 2001)
    ]
    end_periods += [("copied", "2020", "Q01")] * 500
    end_periods += [
        ("hot", "2000", "Q02"),
        ("S1", None, "Q04"),
        ("S2", "2019", "Q05"),
        ("", "FY21", None),
    ]
    rows = [
        (series_id, "10", "1", None, "3", "S", "-", "1990", "Q01", *end)
        for series_id, *end in end_periods
    ]
    return write_tables(
        tmp_path / "tables",
        {"series_raw": rows, "observations_raw": lines("hot", [1, 2])},
    )


def test_distinct_series_count_does_not_aggregate_in_scan_stage(large, many_series):
    series = silver.clean_series(RawTables(large, many_series)["series_raw"])
    assert not scan_stage_sorts_or_aggregates(
        series.selectExpr("count(DISTINCT series_id)")
    )
