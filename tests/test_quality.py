"""Test that data quality checks detect invalid data, rather than just passing on valid tables."""

import pytest

from quarterwatch.quality import queries, suite
from tests.rows import create_clean_observations, make_df, collect_sorted_tuples

KEY_SCHEMA = "series_id string, year int, period string"

# Table name -> (schema, deliberately invalid rows, expected count for each check).
INVALID_DATA_BY_TABLE = {
    "silver_observations": (
        f"{KEY_SCHEMA}, value double, period_type string",
        [(None, None, None, None, "OTHER")] * 3
        + [("A", 1899, "Q01", 1.0, "ANNUAL"), ("A", 2100, "A01", 1.0, "ANNUAL")],
        {"populated": 5, "unique_grain": 1, "year_valid": 1, "period_valid": 1}
        | {
            f"{column}_not_null": 3
            for column in ("series_id", "year", "period", "value")
        },
    ),
    "dim_series": (
        "series_id string, series_label string",
        [(None, None), (None, ""), ("A", "  "), ("B", "Label")],
        {"populated": 4, "unique_grain": 1, "label_present": 3},
    ),
    "fact_observations": (
        f"{KEY_SCHEMA}, period_type string, quarter int, observation_date string",
        [
            ("A", 1, "Q01", "QUARTERLY", None, None),
            ("A", 2, "Q01", "QUARTERLY", 5, "x"),
            ("A", 1, "Q05", "OTHER", None, None),
        ],
        {"populated": 3, "unique_grain": 0, "quarter_valid": 2, "date_present": 1},
    ),
    "annual_metrics": (
        "series_id string, year int, is_best_year boolean",
        [
            ("A", 1, False),
            ("A", 1, None),
            ("B", 1, True),
            ("B", 2, True),
            ("C", 1, True),
            ("C", 2, False),
        ],
        {"populated": 6, "unique_grain": 1, "one_best_year": 2},
    ),
    "series_movement": (
        "movement_direction string, movement_magnitude string",
        [("UP", "HUGE"), ("INCREASE", "small"), (None, None)],
        {"populated": 3, "direction_valid": 1, "magnitude_valid": 2},
    ),
    "anomaly_scores": (
        "severity string, baseline_ready boolean, baseline_observation_count bigint, anomaly_score double",
        [("LOW", True, 3, -1.0), ("NORMAL", False, 3, 0.0), (None, True, 4, None)],
        {
            "populated": 3,
            "severity_valid": 1,
            "readiness_consistent": 1,
            "score_not_negative": 1,
        },
    ),
    "anomaly_events": (
        f"{KEY_SCHEMA}, severity string, anomaly_reason string",
        [("A", 1, "Q01", "NORMAL", " "), ("A", 1, "Q01", "HIGH", "Reason")],
        {"unique_grain": 1, "severity_valid": 1, "reason_present": 1},
    ),
    "quarterly_metrics": (KEY_SCHEMA, [], {"populated": 0, "unique_grain": 0}),
}


def get_table_checks(table, checks=suite.CHECKS):
    return next(table_checks for table_checks in checks if table_checks.table == table)


@pytest.mark.parametrize("table", INVALID_DATA_BY_TABLE)
def test_checks_count_violations(spark, table):
    schema, rows, expected_counts = INVALID_DATA_BY_TABLE[table]
    results = get_table_checks(table).measure(make_df(spark, schema, rows))
    assert collect_sorted_tuples(results, "check_name", "observed", "passed") == sorted(
        (name, count, count > 0 if name == "populated" else count == 0)
        for name, count in expected_counts.items()
    )


def test_annual_periods_fail_quarterly_only_checks(spark):
    df = make_df(
        spark,
        INVALID_DATA_BY_TABLE["silver_observations"][0],
        [("A", 2000, "A01", 1.0, "ANNUAL")],
    )
    results = get_table_checks(
        "silver_observations", suite.restrict_checks_to_quarters()
    ).measure(df)
    assert collect_sorted_tuples(results.filter("NOT passed"), "check_name") == [
        ("period_valid",)
    ]
