"""Test per-series models against brute-force references and trained models on held-out data."""

import statistics

import numpy as np
import pytest
from pyspark.sql.functions import expr

from quarterwatch.models import classifier, clusters, pooled, queries, unsupervised
from quarterwatch.plans.queries import silver_observations
from quarterwatch.sources.raw_tables import read_table
from quarterwatch.sources.tables import SnapshotTable
from tests.compare import DuckDbOracle, assert_same_rows
from tests.rows import (
    make_arrow_table,
    parse_utc,
    create_clean_observations,
    make_df,
    make_raw_observation,
    lines,
    collect_sorted_tuples,
    write_tables,
)

KEY_COLUMNS = ["series_id", "year", "period"]


@pytest.fixture(scope="module")
def larger_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def larger_sql(larger_dir):
    return DuckDbOracle(larger_dir)


def query_grouped_by_series(sql, condition):
    rows = sql(
        f"SELECT * EXCLUDE (observation_date) FROM quarterly_metrics WHERE {condition} ORDER BY year, period"
    )
    return rows.to_pandas().groupby("series_id")


def area_under_roc(scores, labels):
    positives = scores[labels].to_numpy()
    negatives = scores[~labels].to_numpy()
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_trend_matches_penalised_least_squares(spark, data_dir, sql):
    fits = dict(
        iter(
            queries.trend_cycle(spark, data_dir)
            .toArrow()
            .to_pandas()
            .sort_values(KEY_COLUMNS)
            .groupby("series_id")
        )
    )
    for series_id, rows in query_grouped_by_series(sql, "year BETWEEN 1900 AND 2100"):
        second_difference = np.diff(np.eye(len(rows)), 2, axis=0)
        trend = np.linalg.solve(
            np.eye(len(rows)) + 1600 * second_difference.T @ second_difference,
            rows.value,
        )
        fit = fits.pop(series_id)
        tolerance = 1e-8 * rows.value.abs().max()
        assert (
            fit[[*KEY_COLUMNS, "value"]].values.tolist()
            == rows[[*KEY_COLUMNS, "value"]].values.tolist()
        )
        assert np.abs(fit.trend - trend).max() <= tolerance
        assert np.abs(fit.cycle - (fit.value - trend)).max() <= tolerance
    assert not fits


def test_seasonal_forecast_matches_weighted_least_squares(spark, data_dir, sql):
    expected = []
    for series_id, rows in query_grouped_by_series(sql, "year BETWEEN 1900 AND 2100"):
        if np.bincount(rows.quarter, minlength=5)[1:].min() < 2:
            continue
        time = (4 * rows.year + rows.quarter - 1).to_numpy()
        sqrt_weights = np.sqrt(0.9 ** np.arange(len(rows))[::-1])
        design = np.c_[time - time[-1], np.eye(4)[time % 4]]
        slope, *intercepts = np.linalg.lstsq(
            design * sqrt_weights[:, None], rows.value * sqrt_weights
        )[0]
        for horizon, target_time in enumerate(range(time[-1] + 1, time[-1] + 5), 1):
            forecast = slope * horizon + intercepts[target_time % 4]
            expected.append(
                (
                    series_id,
                    horizon,
                    target_time // 4,
                    f"Q0{target_time % 4 + 1}",
                    forecast,
                    slope,
                )
            )
    schema = "series_id string, horizon int, year int, period string, forecast double, slope double"
    assert_same_rows(
        queries.seasonal_trend_forecast(spark, data_dir),
        make_arrow_table(schema, expected),
    )


def test_sigma_clipping_matches_recursive_reference(spark, data_dir, sql):
    def sigma_clip(values, rounds):
        mean = statistics.fmean(values)
        stddev = statistics.stdev(values) if len(values) > 1 else None
        inliers = (
            [x for x in values if round(abs(x - mean) / stddev, 6) < 3]
            if (stddev or 0) > 1e-6
            else values
        )
        return (
            (len(values), rounds, mean, stddev)
            if inliers == values
            else sigma_clip(inliers, rounds + 1)
        )

    changes = query_grouped_by_series(sql, "qoq_change IS NOT NULL")
    expected = [
        (series_id, len(rows), *sigma_clip(list(rows.qoq_change), 0))
        for series_id, rows in changes
    ]
    schema = (
        "series_id string, change_count bigint, kept_count bigint, rounds int, "
        "clipped_mean double, clipped_stddev double"
    )
    assert max(row[3] for row in expected) > 2
    assert_same_rows(
        queries.clipped_baselines(spark, data_dir), make_arrow_table(schema, expected)
    )


def test_regimes_match_brute_force_binary_segmentation(spark, data_dir, sql):
    def compute_sse(changes):
        return ((changes - changes.mean()) ** 2).sum()

    def split_segments(rows, total_sse):
        changes = rows.yoy_change.to_numpy()
        splits = range(8, len(rows) - 7) if total_sse > 1e-6 else []
        gains = [
            round(
                (
                    compute_sse(changes)
                    - compute_sse(changes[:split])
                    - compute_sse(changes[split:])
                )
                / total_sse,
                9,
            )
            for split in splits
        ]
        if max(gains, default=0) <= 0.05:
            return [rows]
        split = splits[gains.index(max(gains))]
        return split_segments(rows[:split], total_sse) + split_segments(
            rows[split:], total_sse
        )

    expected = [
        (
            series_id,
            regime,
            *segment[KEY_COLUMNS[1:]].iloc[0],
            *segment[KEY_COLUMNS[1:]].iloc[-1],
            len(segment),
            segment.yoy_change.mean(),
        )
        for series_id, rows in query_grouped_by_series(sql, "yoy_change IS NOT NULL")
        for regime, segment in enumerate(
            split_segments(rows, compute_sse(rows.yoy_change)), 1
        )
    ]
    schema = (
        "series_id string, regime int, start_year int, start_period string, end_year int, end_period string, "
        "quarter_count bigint, mean_yoy_change double"
    )
    assert max(row[1] for row in expected) > 2
    assert_same_rows(
        queries.growth_regimes(spark, data_dir), make_arrow_table(schema, expected)
    )


def test_similar_series_approximate_exhaustive_search(spark, larger_dir, larger_sql):
    changes = {
        series_id: np.diff(rows.value)
        for series_id, rows in query_grouped_by_series(
            larger_sql, "year BETWEEN 2019 AND 2024"
        )
    }
    eligible = [
        series_id
        for series_id, diffs in changes.items()
        if len(diffs) == 23 and diffs.std(ddof=1) > 1e-6
    ]
    correlations = np.corrcoef(
        [changes[series_id] for series_id in eligible]
    ) - 9 * np.eye(len(eligible))
    actual = {}
    for series_id, match_id, correlation in queries.approx_similar_series(
        spark, larger_dir
    ).collect():
        assert series_id not in actual and correlation >= 0.9
        assert correlation == pytest.approx(
            correlations[eligible.index(series_id), eligible.index(match_id)], abs=1e-9
        )
        actual[series_id] = correlation
    hits = [
        actual.get(series_id, 0) >= best - 0.03
        for series_id, best in zip(eligible, correlations.max(axis=1))
        if best >= 0.95
    ]
    assert len(hits) > 20 and np.mean(hits) >= 0.9


def test_clusters_are_compact_and_series_are_assigned_to_nearest_centroid(
    spark, larger_dir, larger_sql
):
    result = queries.series_clusters(spark, larger_dir).toArrow()
    assert_same_rows(
        result.drop_columns(["cluster", "distance"]), larger_sql["movement_shares"]
    )
    rows = result.to_pandas()
    points = rows[list(clusters.SHARES)].to_numpy()
    centroids = rows.groupby("cluster")[list(clusters.SHARES)].mean()
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.allclose(rows.distance, distances[rows.index, rows.cluster])
    assert (distances.argmin(axis=1) == rows.cluster).mean() >= 0.98
    assert (rows.distance**2).sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 3


@pytest.mark.parametrize("count", [0, 3])
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, count):
    shares = clusters.movement_shares(
        create_clean_observations(spark, {str(i): [1] * 12 for i in range(count)})
    )
    assert (
        collect_sorted_tuples(clusters.cluster_series(shares), "cluster", "distance")
        == [(0, 0.0)] * count
    )


def test_pooled_forecast_outperforms_naive_baseline(
    spark, larger_dir, larger_sql, tmp_path
):
    forecasts = queries.pooled_forecast(spark, larger_dir, str(tmp_path)).toArrow()
    expected = larger_sql(
        """SELECT series_id, year, period, value, previous_value, rolling_12_period_stddev AS scale
           FROM quarterly_metrics
           QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY year, period) > 12
               AND year BETWEEN 2022 AND 2100"""
    )
    assert_same_rows(forecasts.drop_columns("forecast"), expected.drop_columns("scale"))
    assert np.isfinite(forecasts["forecast"].to_numpy()).all()
    rows = forecasts.to_pandas().merge(expected.to_pandas()).query("scale > 1e-6")
    errors = [
        ((rows.value - prediction).abs() / rows.scale).mean()
        for prediction in (rows.forecast, rows.previous_value)
    ]
    assert errors[0] <= 0.9 * errors[1]
    report = SnapshotTable(spark, f"{tmp_path}/forecast_backtest").read()
    assert tuple(report.first()) == pytest.approx((len(rows), *errors))


def test_forecast_has_no_leakage_from_target_or_future_values(spark, data_dir):
    observations = silver_observations(spark, data_dir)
    perturbed = observations.withColumn(
        "value", expr("IF(year >= 2023, 5 - 3 * value, value)")
    )
    original_forecasts, perturbed_forecasts = (
        pooled.forecast_next_quarters(df)
        .where("year = 2022 OR (year, period) = (2023, 'Q01')")
        .drop("value")
        for df in (observations, perturbed)
    )
    assert_same_rows(original_forecasts, perturbed_forecasts)


def test_classifier_outperforms_rule_score_on_holdout_years(
    spark, larger_dir, larger_sql, tmp_path
):
    scored = queries.incident_classifier(spark, larger_dir, str(tmp_path)).toArrow()
    expected = larger_sql("""SELECT series_id, year, period, anomaly_score, verdict
           FROM anomaly_scores LEFT JOIN review_verdicts USING (series_id, year, period)
           WHERE baseline_ready AND year >= 2018""")
    assert_same_rows(scored.drop_columns("incident_probability"), expected)
    assert scored.to_pandas().incident_probability.between(0, 1).all()
    labelled = scored.drop_null().to_pandas()
    auc_by_score = {
        column: area_under_roc(labelled[column], labelled.verdict)
        for column in ("incident_probability", "anomaly_score")
    }
    assert auc_by_score["incident_probability"] >= auc_by_score["anomaly_score"] + 0.03
    reported = collect_sorted_tuples(
        SnapshotTable(spark, f"{tmp_path}/classifier_quality").read(),
        "score",
        "area_under_roc",
    )
    assert dict(reported) == pytest.approx(auc_by_score, abs=1e-3)


def test_holdout_labels_do_not_affect_probabilities(spark, data_dir):
    reviews = read_table(spark, data_dir, "incident_reviews")
    flipped = reviews.withColumn("is_incident", expr("is_incident != (year >= 2018)"))
    original_scores, flipped_scores = (
        classifier.predict_incident_probabilities(
            silver_observations(spark, data_dir), labels
        ).drop("verdict")
        for labels in (reviews, flipped)
    )
    assert_same_rows(original_scores, flipped_scores)


def test_classifier_handles_perfectly_separable_labels(spark):
    observations = create_clean_observations(
        spark, {"A": [1, 2, 3, 4, 5, 6, 7, 900, *range(9, 22), 900]}, first_year=2016
    )
    reviews = [
        (1, "A", 2017, "Q03", False, parse_utc("2020-01-01")),
        (2, "A", 2017, "Q04", True, parse_utc("2020-01-01")),
    ]
    scored = classifier.predict_incident_probabilities(
        observations, make_df(spark, "incident_reviews", reviews)
    )
    probabilities = [row[-1] for row in collect_sorted_tuples(scored)]
    assert all(0 <= probability <= 1 for probability in probabilities)
    assert probabilities[-2] < 0.5 < probabilities[-1]


def test_models_fall_back_without_training_data(spark):
    recent = create_clean_observations(
        spark, {"A": [*range(1, 13), 900]}, first_year=2022
    )
    assert collect_sorted_tuples(
        pooled.forecast_next_quarters(recent), "value", "forecast"
    ) == [(900.0, 12.0)]
    scored = classifier.predict_incident_probabilities(
        recent, make_df(spark, "incident_reviews", [])
    )
    assert collect_sorted_tuples(
        scored.where("year = 2025"), "incident_probability"
    ) == [(1.0,)]


def test_unsupervised_ranking_finds_reviewed_incidents(spark, larger_dir, larger_sql):
    ranked = (
        queries.unsupervised_anomaly_model(spark, larger_dir)
        .toArrow()
        .to_pandas()
        .sort_values("departure_rank")
    )
    assert list(ranked.departure_rank) == list(range(1, len(ranked) + 1))
    assert ranked.departure.is_monotonic_decreasing
    reviewed = larger_sql(
        "SELECT * FROM anomaly_scores JOIN review_verdicts USING (series_id, year, period)"
    )
    labelled = ranked.merge(reviewed.to_pandas(), on=KEY_COLUMNS)
    assert area_under_roc(labelled.departure, labelled.verdict) >= area_under_roc(
        labelled.anomaly_score, labelled.verdict
    )


def test_unsupervised_ranking_reports_large_revision_as_main_signal(spark, tmp_path):
    rng = np.random.default_rng(0)
    rows = [
        row
        for series_id in "ABCDEF"
        for row in lines(series_id, np.round(100 + rng.standard_normal(40).cumsum(), 2))
    ]
    outlier_revision = make_raw_observation(
        "C", 2006, "Q02", 900, released="2023-01-01"
    )
    ranked = queries.unsupervised_anomaly_model(
        spark, write_tables(tmp_path, {"observations_raw": [*rows, outlier_revision]})
    )
    assert collect_sorted_tuples(
        ranked.where("departure_rank = 1"), *KEY_COLUMNS, "main_signal"
    ) == [("C", 2006, "Q02", "revision")]
    assert ranked.dropna(subset=list(unsupervised.SIGNALS)).count() == 6 * 32
