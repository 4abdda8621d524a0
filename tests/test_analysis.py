"""Analysis tests for what the reference SQL cannot verify: ordering, output directories, error bounds and plans."""

import re
from datetime import date

import numpy as np
import pytest

from quarterwatch.analysis import queries, questions, sketches
from quarterwatch.plans import queries as layers
from quarterwatch.sources.tables import SnapshotTable, discover_tables
from tests.compare import assert_same_rows
from tests.rows import get_physical_plan, collect_sorted_tuples


def test_results_follow_documented_sort_order(spark, data_dir, tmp_path):
    ids = [
        row.series_id for row in queries.best_year_by_series(spark, data_dir).collect()
    ]
    assert ids == sorted(ids)
    series_rows = queries.series_period_population(
        spark, data_dir, "GAPS", "Q02"
    ).collect()
    assert [(row.year, row.value) for row in series_rows] == [
        (2003, 90.0),
        (2001, 6.0),
        (2000, 2.0),
    ]
    summary = queries.population_stats(spark, data_dir, str(tmp_path)).first()
    years = [
        row.year
        for row in SnapshotTable(spark, f"{tmp_path}/population_years").read().collect()
    ]
    assert years == sorted(years) and len(years) == summary.year_count


def test_rebuilding_one_day_leaves_other_days_unchanged(spark, data_dir, sql, tmp_path):
    files_before = set(
        queries.observations_as_of(spark, data_dir, str(tmp_path)).inputFiles()
    )
    queries.observations_as_of(spark, data_dir, str(tmp_path), [date(2024, 1, 1)])
    df = spark.read.parquet(
        *(table.contents().path for table in discover_tables(spark, str(tmp_path)))
    )
    assert (
        files_before - set(df.inputFiles())
        == {file for file in files_before if "/2024-01-01/" in file}
        != set()
    )
    assert_same_rows(df, sql["observations_as_of"])


def test_percentiles_are_observed_values_within_rank_error_bound(spark):
    num_rows = 300_000
    observations_df = spark.range(0, num_rows, numPartitions=16).selectExpr(
        "string(id % 100) AS series_id",
        "'Q01' AS period",
        f"double(id * 7919 % {num_rows} + 1) AS value",
    )
    series_df = spark.sql(
        "SELECT 'unused' AS series_id, 'm' AS measure_code, 'd' AS duration_code"
    )
    (group,) = sketches.estimate_value_percentiles(observations_df, series_df).collect()
    assert (
        group.measure_code,
        group.observation_count,
        group.min_value,
        group.max_value,
    ) == (None, num_rows, 1, num_rows)
    for name, quantile in sketches.PERCENTILES.items():
        assert (
            group[name].is_integer()
            and abs(group[name] - quantile * num_rows) <= num_rows / 10_000 + 1
        )


def test_small_group_percentiles_are_within_rank_error_bound(spark, data_dir, sql):
    groups = sql(
        """SELECT measure_code, duration_code, list(value ORDER BY value) AS ascending
           FROM fact_observations WHERE period_type = 'QUARTERLY' GROUP BY ALL"""
    )
    values_by_group = {
        (row["measure_code"], row["duration_code"]): np.array(row["ascending"])
        for row in groups.to_pylist()
    }
    actual = queries.approx_value_percentiles(spark, data_dir).collect()
    assert len(actual) == len(values_by_group)
    for row in actual:
        sorted_values = values_by_group[row.measure_code, row.duration_code]
        assert (row.observation_count, row.min_value, row.max_value) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        for name, quantile in sketches.PERCENTILES.items():
            ranks = np.flatnonzero(sorted_values == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(sorted_values)).min()
                <= len(sorted_values) / 10_000 + 1
            )


def test_coverage_is_exact_at_low_cardinality(spark, data_dir, sql):
    expected = sql("""WITH r AS (
               SELECT *, date_trunc('month', make_timestamp(epoch_us(loaded_at)))::DATE AS load_month
               FROM parsed_observations WHERE readable
           )
           SELECT load_month, count(*) AS row_count, count(DISTINCT series_id) AS series_count,
                  count(DISTINCT (series_id, year, period)) AS key_count,
                  (SELECT count(DISTINCT series_id) FROM r e WHERE e.load_month <= r.load_month) AS series_to_date,
                  (SELECT count(DISTINCT (series_id, year, period)) FROM r e WHERE e.load_month <= r.load_month)
                      AS keys_to_date
           FROM r GROUP BY load_month""")
    assert_same_rows(queries.approx_series_counts(spark, data_dir), expected)


def test_coverage_estimates_are_within_tolerance_and_ignore_order_and_duplicates(spark):
    df = spark.range(0, 200_000, numPartitions=1).selectExpr(
        "string(id div 2) AS series_id",
        "int(id % 2) AS year",
        "'Q01' AS period",
        "timestamp_seconds(id % 2 * 3e6) AS loaded_at",
    )
    estimates = collect_sorted_tuples(
        sketches.estimate_monthly_coverage(df).drop("row_count")
    )
    assert estimates[1][1:] == pytest.approx(
        (100_000, 100_000, 100_000, 200_000), rel=0.05
    )
    assert (
        collect_sorted_tuples(
            sketches.estimate_monthly_coverage(df.union(df).repartition(5)).drop(
                "row_count"
            )
        )
        == estimates
    )


def test_anomaly_scoring_uses_one_window_after_partial_aggregation(spark, data_dir):
    plan = get_physical_plan(layers.anomaly_scores(spark, data_dir))
    assert (plan.count("Window "), plan.count("Exchange "), plan.count("FileScan")) == (
        1,
        2,
        1,
    )
    assert "partial_max" in plan
    assert "source_url" not in plan and "Python" not in plan


def test_series_filter_is_pushed_down_to_scan_before_parsing(spark, data_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(queries.series_period_population(spark, data_dir))
    assert (
        questions.HEADLINE_SERIES
        in plan.partition("Generate")[2].partition("FileScan")[0]
    )
    assert f"StringContains(series_id,{questions.HEADLINE_SERIES})" in plan


def test_top_movers_applies_limit_before_shuffle(spark, data_dir):
    assert "5, Partial" in get_physical_plan(queries.top_movers(spark, data_dir))


def test_population_windows_are_partitioned(spark, data_dir):
    assert "SinglePartition" not in get_physical_plan(
        layers.population_context(spark, data_dir)
    )
