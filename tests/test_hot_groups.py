"""Tests that operators return complete results and distribute work under key skew."""

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quarterwatch.analysis import vintages
from quarterwatch.operators import history
from quarterwatch.operators.blocks import BLOCK, split_into_blocks
from quarterwatch.operators.groups import join_lookup, with_group_aggregates
from quarterwatch.operators.neighbours import (
    SearchConfig,
    find_nearest_neighbours,
    assign_lsh_buckets,
)
from quarterwatch.operators.ranking import compute_exact_quantiles, with_rank
from quarterwatch.plans import silver
from tests.compare import assert_same_rows
from tests.rows import (
    make_arrow_table,
    make_df,
    make_raw_observation,
    lines,
    get_physical_plan,
    collect_sorted_tuples,
)

SCHEMA = "key string, time int, value double"


def make_skewed_rows(copies: int) -> list[tuple]:
    rng = random.Random(1)
    keys = ["hot"] * 300 + [None] * 150 + [f"small {i % 20}" for i in range(100)]
    rows = [(key, rng.randrange(200), round(rng.gauss(0, 9), 3)) for key in keys]
    return rows + [("hot", 77, 1.0)] * copies


def group_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row[1:])
    return {key: sorted(group_rows) for key, group_rows in groups.items()}


@pytest.mark.parametrize(("block_rows", "copies"), [(2, 0), (40, 0), (40, 300)])
def test_history_crosses_block_boundaries(spark, block_rows, copies):
    rows = make_skewed_rows(copies)
    expected = [
        (
            key,
            time,
            value,
            *(group_rows[i - lag][1] if i >= lag else None for lag in (1, 5)),
            min(i, 5),
        )
        for key, group_rows in group_by_key(rows).items()
        for i, (time, value) in enumerate(group_rows)
    ]
    history_df = history.with_long_history(
        make_df(spark, SCHEMA, rows), ["key"], ["time", "value"], "value", 5, block_rows
    )
    assert_same_rows(
        history_df.selectExpr(
            "key",
            "time",
            "value",
            f"{history.lag_column_name(1)} a",
            f"{history.lag_column_name(5)} b",
            f"{history.trailing_count_sql(5)} n",
        ),
        make_arrow_table(f"{SCHEMA}, a double, b double, n int", expected),
    )


def test_hot_keys_and_duplicate_rows_are_split_across_blocks(spark):
    blocks = split_into_blocks(
        make_df(spark, SCHEMA, make_skewed_rows(copies=2000)),
        ["key"],
        ["time", "value"],
        block_rows=100,
    )
    block_sizes = [
        row["count"] for row in blocks.rows.groupBy("key", BLOCK).count().collect()
    ]
    assert sum(block_sizes) == 2550
    assert max(block_sizes) < 200


@pytest.mark.parametrize("block_rows", [25, None])
def test_ranks_and_quantiles_are_exact(spark, block_rows):
    rows = make_skewed_rows(copies=200)
    df = make_df(spark, SCHEMA, rows)
    values_by_key = {
        key: sorted(value for _, value in group_rows)
        for key, group_rows in group_by_key(rows).items()
    }
    expected_ranks = [
        (key, value, rank, len(group))
        for key, group in values_by_key.items()
        for rank, value in enumerate(group, 1)
    ]
    assert_same_rows(
        with_rank(df, ["key"], ["value"], block_rows).select(
            "key", "value", "rank", "group_size"
        ),
        make_arrow_table(
            "key string, value double, rank bigint, group_size bigint", expected_ranks
        ),
    )
    quantiles_df = compute_exact_quantiles(
        df, ["key"], "value", {"least": 0.0, "high": 0.75}, (), block_rows
    )
    assert set(collect_sorted_tuples(quantiles_df)) == {
        (key, len(group), group[0], group[math.ceil(0.75 * len(group)) - 1])
        for key, group in values_by_key.items()
    }


def test_hot_key_versions_are_numbered_across_blocks(spark):
    rng = random.Random(2)
    hot_key_rows = [
        make_raw_observation(
            "hot",
            2020,
            "Q01",
            rng.choice([1, 1, 1, 2]),
            released=f"2024-01-01T{hour:02d}:{minute:02d}",
        )
        for hour in range(6)
        for minute in range(60)
    ]
    valid_df = silver.parse_valid_observations(
        make_df(spark, "observations_raw", hot_key_rows + lines("quiet", [1, 2]))
    )
    single_window_df = vintages.build_version_history(valid_df)
    assert single_window_df.count() > 100
    assert_same_rows(
        vintages.build_version_history(valid_df, block_rows=20), single_window_df
    )


def test_group_aggregates_are_added_to_every_row(spark):
    df = make_df(
        spark, "key string, id int", [("hot", i) for i in range(50)] + [("alone", 99)]
    )
    result_df = with_group_aggregates(
        df, ["key"], ["id"], {"size": (F.sum, lit(1)), "last": (F.max, col("id"))}
    )
    assert (
        collect_sorted_tuples(result_df, "key", "size", "last")
        == [("alone", 1, 99)] + [("hot", 50, 49)] * 50
    )


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
        }
    )
    df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id, 1) AS key", "id"
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("tile_size", [2048, 24])
def test_finds_nearest_neighbours_with_many_duplicate_vectors(spark, tile_size):
    rng = np.random.default_rng(3)
    originals = rng.standard_normal((150, 23))
    noisy = originals + 0.28 * rng.standard_normal(originals.shape)
    vectors = np.vstack([originals, noisy, np.tile(originals[0], (200, 1))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors @ vectors.T - 9 * np.eye(len(vectors))

    vectors_df = spark.createDataFrame(
        [(str(i), vector) for i, vector in enumerate(vectors.tolist())],
        ["id", "vector"],
    )
    matches = find_nearest_neighbours(
        vectors_df, SearchConfig(tile_size=tile_size)
    ).collect()
    actual = {int(match.id): match.similarity for match in matches}
    assert len(actual) == len(matches)
    assert all(
        match.similarity
        == pytest.approx(similarities[int(match.id), int(match.partner)])
        for match in matches
    )
    expected = {
        i: max_similarity
        for i, max_similarity in enumerate(similarities.max(axis=1)[:300])
        if max_similarity >= 0.95
    }
    assert len(expected) > 200
    assert (
        np.mean(
            [
                actual.get(i, 0) >= max_similarity - 0.03
                for i, max_similarity in expected.items()
            ]
        )
        >= 0.97
    )
    assert all(actual[i] == pytest.approx(1) for i in range(300, 500))


def create_correlated_vectors(spark, count):
    """Generate vectors with pairwise cosine similarity of about 0.8; the last 100 are near-duplicates of the first 100."""
    rng = np.random.default_rng(count)
    vectors = 2 * np.ones(23) + rng.standard_normal((count, 23))
    vectors[-100:] = vectors[:100] + 0.25 * rng.standard_normal((100, 23))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors, spark.createDataFrame(
        pa.table({"id": np.arange(count).astype(str), "vector": list(vectors)})
    )


def test_search_on_correlated_vectors_scales_linearly_and_finds_near_duplicates(spark):
    config, comparisons = SearchConfig(), []
    for count in (12_000, 24_000):
        vectors, vectors_df = create_correlated_vectors(spark, count)
        bucket_sizes = (
            assign_lsh_buckets(vectors_df, config)
            .groupBy("bucket")
            .count()
            .toPandas()["count"]
        )
        assert (
            bucket_sizes.max() <= config.tile_size
            and bucket_sizes.sum() == count * config.hash_shape(count)[0]
        )
        comparisons.append((bucket_sizes**2).sum())
    assert comparisons[1] < 2.5 * comparisons[0]

    max_similarities = (vectors[:1000] @ vectors.T - 9 * np.eye(1000, count)).max(
        axis=1
    )
    actual = {
        int(match.id): match.similarity
        for match in find_nearest_neighbours(vectors_df, config).collect()
    }
    hits = np.array([actual.get(i, 0) for i in range(1000)]) >= max_similarities - 0.03
    assert hits[:100].mean() >= 0.95 and hits[max_similarities >= 0.95].mean() >= 0.95
