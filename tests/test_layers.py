"""Tests for silver and gold transformations, using inputs small enough to verify by hand."""

from datetime import date

import pytest

from quarterwatch.plans import gold, silver
from tests.rows import (
    create_clean_observations,
    make_df,
    make_raw_observation,
    collect_sorted_tuples,
)


@pytest.fixture
def series(spark):
    rows = [
        ("A", "1", "2", "3", "3", " y", "-", "2000", "Q01", "2001", "Q04"),
        ("B", "01", "2", None, *(None,) * 7),
    ]
    return silver.enrich_series(
        make_df(spark, "series_raw", rows),
        make_df(
            spark,
            "sector_raw",
            [("1 ", "Toy Manufacturing"), ("1", "Old name"), ("1", None)],
        ),
        make_df(spark, "class_raw", [("2", " ")]),
        make_df(spark, "measure_raw", [("3", "Hours")]),
    )


@pytest.fixture
def population(spark):
    rows = [
        (None, "Nameless", "2000", 1.0),
        ("B", "Second", "2000", 2.0),
        ("A", "First", " 2000", 3.9),
    ]
    return silver.clean_population(make_df(spark, "population_raw", rows))


def test_parses_only_well_formed_finite_numbers(spark):
    values = [
        " +4.1",
        "2100E-3",
        ".5",
        "5.",
        "-",
        "NaN",
        "1,204.5",
        "1e999",
        "1d",
        "\t1",
        "",
    ]
    raw_df = make_df(
        spark,
        "observations_raw",
        [
            make_raw_observation("A", year, "q01 ", value)
            for year, value in enumerate(values)
        ],
    )
    assert collect_sorted_tuples(
        silver.clean_observations(raw_df), "year", "value"
    ) == [(0, 4.1), (1, 2.1), (2, 0.5), (3, 5.0)]


def test_deduplication_keeps_latest_release_regardless_of_load_time(spark):
    rows = [
        make_raw_observation(
            "A ", 2020, "Q01", 1, "a", released="2024-05-01", loaded="2024-05-02"
        ),
        make_raw_observation(
            "A", 2020, "q01", 1, "b", released="2024-05-01", loaded="2024-05-02"
        ),
        make_raw_observation(
            "A", 2020, "Q01", 2, released="2024-02-01", loaded="2025-01-01"
        ),
        make_raw_observation("A", 2020, "Q01", 3, released=None),
        make_raw_observation("A", 2020, "Q01", "-", released="2024-08-01"),
    ]
    for ordered_rows in (rows, rows[::-1]):
        cleaned_df = silver.clean_observations(
            make_df(spark, "observations_raw", ordered_rows)
        )
        assert collect_sorted_tuples(cleaned_df) == [
            ("A", 2020, "Q01", 1.0, "b", "QUARTERLY")
        ]


def test_labels_skip_null_parts_but_keep_empty_strings(series):
    dimension_df = gold.build_series_dimension(series)
    assert collect_sorted_tuples(
        dimension_df,
        "series_id",
        "series_label",
        "is_manufacturing",
        "is_seasonally_adjusted",
    ) == [
        ("A", "Toy Manufacturing: : Hours", True, True),
        ("B", "", False, False),
    ]


def test_facts_are_dated_by_period_and_population_join_does_not_fan_out(
    spark, series, population
):
    rows = [
        make_raw_observation("A", 2000, period, 1) for period in ("Q03", "A01", "Q05")
    ] + [make_raw_observation("unknown", 10000, "Q01", 1)]
    observations_df = silver.clean_observations(
        make_df(spark, "observations_raw", rows)
    )
    facts_df = gold.build_observation_facts(observations_df, series, population)
    assert collect_sorted_tuples(
        facts_df, "period", "period_type", "quarter", "observation_date", "population"
    ) == [
        ("A01", "ANNUAL", None, date(2000, 1, 1), 3),
        ("Q01", "QUARTERLY", 1, None, None),
        ("Q03", "QUARTERLY", 3, date(2000, 7, 1), 3),
        ("Q05", "OTHER", None, None, 3),
    ]


def test_changes_use_row_lags_and_divide_by_absolute_previous_value(spark):
    metrics_df = gold.quarterly_metrics(
        create_clean_observations(spark, {"A": [-2, -1, None, 0, 5, 6]})
    )
    sorted_rows = collect_sorted_tuples(
        metrics_df,
        "year",
        "period",
        "qoq_change_pct",
        "yoy_change",
        "rolling_4_period_avg",
    )
    assert [row[2:] for row in sorted_rows] == [
        (None, None, None),
        (50.0, None, -2.0),
        (100.0, None, -1.5),
        (None, None, -1.0),
        (20.0, 8.0, 0.5),
    ]


def test_magnitude_thresholds_are_one_and_five_percent(spark):
    values_by_series = {
        "a": [1000, 1009],
        "b": [1000, 990],
        "c": [1000, 1050],
        "d": [0, 0],
    }
    movement_df = gold.with_movement(
        gold.quarterly_metrics(create_clean_observations(spark, values_by_series))
    ).filter("period = 'Q02'")
    assert collect_sorted_tuples(
        movement_df, "series_id", "movement_direction", "movement_magnitude"
    ) == [
        ("a", "INCREASE", "STABLE"),
        ("b", "DECREASE", "MODERATE"),
        ("c", "INCREASE", "LARGE"),
        ("d", "NO_CHANGE", "UNKNOWN"),
    ]


def test_floating_point_error_does_not_affect_ties_or_zero_denominators(
    spark, series, population
):
    quarterly_values = [
        0.1,
        0.2,
        None,
        None,
        0.3,
        None,
        None,
        None,
        0.1,
        0.2,
        -0.3,
        None,
        -1,
    ]
    annual_df = gold.annual_metrics(
        create_clean_observations(spark, {"A": quarterly_values}), series, population
    )
    assert collect_sorted_tuples(
        annual_df, "year", "year_rank", "quarter_count", "yoy_change_pct IS NULL"
    ) == [
        (2000, 2, 2, True),
        (2001, 1, 1, False),
        (2002, 3, 3, False),
        (2003, 4, 1, True),
    ]


def test_series_quartiles_are_not_interpolated(spark, series):
    stats_df = gold.build_series_statistics(
        create_clean_observations(spark, {"A": [40, 10, 30, 20], "B": [7]}), series
    )
    assert collect_sorted_tuples(
        stats_df,
        "series_id",
        "q25",
        "median_value",
        "q75",
        "coefficient_of_variation IS NULL",
    ) == [
        ("A", 10.0, 20.0, 30.0, False),
        ("B", 7.0, 7.0, 7.0, True),
    ]


def test_population_change_is_null_on_bigint_overflow(spark):
    raw_df = make_df(
        spark,
        "population_raw",
        [("A", "First", "2000", -9e18), ("A", "First", "2001", 9e18)],
    )
    context_df = gold.build_population_context(silver.clean_population(raw_df)).filter(
        "year = 2001"
    )
    assert collect_sorted_tuples(
        context_df, "population_yoy_change", "population_yoy_change_pct"
    ) == [(None, -200.0)]
