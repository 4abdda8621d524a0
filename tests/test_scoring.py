"""Test anomaly thresholds against hand-computed cases and baseline statistics against pure Python."""

import math
import statistics
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterwatch.operators import scoring
from quarterwatch.plans import statistical
from tests.rows import create_clean_observations, make_df, collect_sorted_tuples

# The expected score and severity apply to the last value in each series.
CASES = {
    "three rows of history": ([1, 2, 3, 900], 5.0, "INSUFFICIENT_HISTORY"),
    "four rows of history": ([1, 2, 3, 4, 900], 6.0, "CRITICAL"),
    "quarterly change of exactly 5 per cent": (
        [100, 100, 100, 100, 105],
        1.0,
        "NORMAL",
    ),
    "yearly change of exactly 10 per cent": ([100, 100, 100, 100, 110], 2.0, "MEDIUM"),
    "z of exactly 3": ([999.9, 999.9, 1000, 1000.1, 1000.1, 1000.3], 2.0, "MEDIUM"),
    "z of exactly -3": ([999.9, 999.9, 1000, 1000.1, 1000.1, 999.7], 2.0, "MEDIUM"),
    "z just under 3": ([999.9, 999.9, 1000, 1000.1, 1000.1, 1000.2999], 0.0, "NORMAL"),
    "quartile distance of exactly 1.5": ([1000, 1001, 1002, 1020, 1005], 2.0, "MEDIUM"),
    "quartile distance and quarterly change": (
        [1000, 1001, 1002, 1200, 1005],
        3.0,
        "HIGH",
    ),
    "all but the yearly change": ([100, 101, 100, 101, 107], 5.0, "CRITICAL"),
    "a value too large to square in the baseline": (
        [1, 1, 1e160, 1, 1, 1, 1, 1, 1],
        0.0,
        "NORMAL",
    ),
    "such a value just before the baseline": (
        [1e160, 1, 3, 1, 3, 1, 3, 1, 3, 9],
        6.0,
        "CRITICAL",
    ),
    "distances beyond the range of a double": (
        [1e308, 1e308, 1e308, -1e308, 1],
        2.0,
        "MEDIUM",
    ),
    "all zero": ([0, 0, 0, 0, 0], 0.0, "NORMAL"),
}


@pytest.fixture(scope="module")
def last_rows(spark):
    scores = statistical.score_quarters(
        create_clean_observations(
            spark, {name: case[0] for name, case in CASES.items()}
        )
    )
    return {row.series_id: row for row in scores.orderBy("year", "period").collect()}


@pytest.mark.parametrize("name", CASES)
def test_score_and_severity(last_rows, name):
    assert (last_rows[name].anomaly_score, last_rows[name].severity) == CASES[name][1:]


def test_z_scores_remain_accurate_after_extreme_value(last_rows):
    # Eight values dominated by a single outlier h have mean h / 8 and standard deviation h / sqrt(8).
    assert last_rows[
        "a value too large to square in the baseline"
    ].z_score_8 == pytest.approx(-1 / math.sqrt(8))
    assert last_rows[
        "such a value just before the baseline"
    ].z_score_8 == pytest.approx(7 / math.sqrt(8 / 7))


def test_anomaly_reason_lists_signals_in_order(spark):
    observations = create_clean_observations(
        spark, {"A": [1000, 1001, 1002, 1200, 1005]}
    )
    events = scoring.extract_events_with_reasons(
        statistical.score_quarters(observations)
    )
    rules = scoring.DEFAULT_RULES
    assert collect_sorted_tuples(events, "anomaly_reason") == [
        (f"{rules.iqr.reason}; {rules.qoq.reason}",)
    ]


def test_scoring_supports_custom_columns_and_rules(spark):
    readings = [(None, 1, step, 100 + 2 * step) for step in range(3)]
    df = make_df(
        spark, "site string, meter int, step int, kwh int", readings
    ).withColumnRenamed("kwh", "used kWh")
    rules = replace(
        scoring.DEFAULT_RULES, qoq=scoring.Signal(1.0, 3.0, "Jumped"), min_history=1
    )
    scored = scoring.score_series(df, ["site", "meter"], ["step"], "used kWh", rules)
    assert collect_sorted_tuples(scored, "step", "severity") == [
        (0, "INSUFFICIENT_HISTORY"),
        (1, "HIGH"),
        (2, "HIGH"),
    ]


VALUES = st.integers(-(10**6), 10**6).map(
    lambda thousandths: thousandths / 1000
) | st.sampled_from([0.0, 0.1, 1e9])


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(VALUES, min_size=1, max_size=30), min_size=8, max_size=8))
def test_baselines_match_python_reference(spark, series_values):
    observations = create_clean_observations(
        spark, {str(i): values for i, values in enumerate(series_values)}
    )
    for row in statistical.build_series_baselines(observations).collect():
        history = series_values[int(row.series_id)][
            : 4 * (row.year - 2000) + int(row.period[-1]) - 1
        ]
        assert row.baseline_observation_count == len(history[-12:])
        for size in (8, 12):
            window = history[-size:]
            mean = statistics.mean(window) if window else None
            stddev = statistics.stdev(window) if len(window) > 1 else None
            assert row[f"baseline_mean_{size}"] == (
                mean if mean is None else pytest.approx(mean, rel=1e-12, abs=1e-9)
            )
            assert row[f"baseline_stddev_{size}"] == (
                stddev and pytest.approx(stddev, rel=1e-12, abs=0)
            )
        sorted_window = sorted(history[-8:])
        quartiles = [
            (
                sorted_window[math.ceil(quantile * len(sorted_window)) - 1]
                if history
                else None
            )
            for quantile in (0.25, 0.5, 0.75)
        ]
        assert [
            row.baseline_q25_8,
            row.baseline_median_8,
            row.baseline_q75_8,
        ] == quartiles
