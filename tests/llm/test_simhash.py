import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import spark_partition_id

from quarterwatch.llm import golay, simhash
from quarterwatch.llm.components import connected_components
from quarterwatch.llm.queries import near_duplicate_groups
from quarterwatch.llm.steps import salted_join
from tests.llm.corpora import EDGE_CASE_IDS, make_documents_df, sort_rows, lower_words
from tests.rows import make_df, collect_sorted_tuples


def fingerprint(text) -> int:
    words = lower_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_components_brute_force(fingerprints: dict[int, int]) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component by comparing all fingerprint pairs."""
    labels = {doc_id: doc_id for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 3 and labels[
            left
        ] != labels[right]:
            low, high = sorted((labels[left], labels[right]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return labels


def test_groups_match_all_pairs_comparison(spark, corpus_dir, corpus):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text, _ in corpus}
    component_ids = find_components_brute_force(fingerprints)
    assert len(set(component_ids.values())) < len(set(fingerprints.values()))
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert collect_sorted_tuples(near_duplicate_groups(spark, corpus_dir)) == expected


def test_nearby_indices_cover_all_words_at_hamming_distance_one():
    words = np.random.default_rng(0).integers(
        2**golay.WORD_BITS, size=20_000, dtype=np.uint64
    )
    indices = golay.nearby_indices(words)
    assert len(np.unique(indices)) == 2**12
    for bit in range(golay.WORD_BITS):
        assert (
            (indices == golay.nearby_indices(words ^ np.uint64(1 << bit))[:, :1])
            .any(axis=1)
            .all()
        )


@pytest.mark.parametrize("centre", [0, 0x9E3779B97F4A7C15, 0x0123456789ABCDEF])
def test_golay_keys_cover_a_home_bucket_of_every_fingerprint_within_distance_three(
    centre,
):
    def generate_keys(fingerprints) -> pa.Table:
        batch = pa.record_batch(
            {"fingerprint": np.array(fingerprints, np.uint64).view(np.int64)}
        )
        return pa.Table.from_batches(simhash._generate_golay_keys([batch]))

    neighbors = [
        centre ^ sum(1 << bit for bit in bits)
        for distance in (1, 2, 3)
        for bits in combinations(range(64), distance)
    ]
    matches_pdf = (
        generate_keys(neighbors)
        .join(generate_keys([centre]).select(["key"]), "key", join_type="left semi")
        .to_pandas()
    )
    assert matches_pdf[~matches_pdf.is_visitor].fingerprint.nunique() == len(neighbors)


@pytest.mark.parametrize("max_bucket", [4, simhash.MAX_BUCKET_SIZE])
def test_oversized_buckets_preserve_connectivity(spark, max_bucket):
    rng = random.Random(1)
    centres = [rng.getrandbits(63) for _ in range(3)]
    noise_masks = [
        sum(1 << bit for bit in rng.sample(range(63), rng.randrange(7)))
        for _ in range(400)
    ]
    fingerprints = dict(
        enumerate(
            [rng.choice(centres) ^ mask for mask in noise_masks] + centres[:1] * 300
        )
    )
    fingerprints_df = make_df(
        spark, "doc_id bigint, fingerprint bigint", fingerprints.items()
    )
    clusters_df = simhash.cluster_fingerprints(fingerprints_df, max_bucket=max_bucket)
    assert dict(
        collect_sorted_tuples(clusters_df, "doc_id", "component_id")
    ) == find_components_brute_force(fingerprints)


def test_long_shuffled_chain_forms_one_component(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    nodes = random.Random(2).sample(range(200), 200)
    edges_df = make_df(spark, "node bigint, parent bigint", zip(nodes, nodes[1:]))
    assert collect_sorted_tuples(connected_components(edges_df)) == [
        (node, 0) for node in range(1, 200)
    ]


def test_salted_join_distributes_hot_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(9000).selectExpr("id", "IF(id % 3 = 0, id, 0) AS key")
    joined_df = salted_join(
        skewed_df,
        spark.range(9000).selectExpr("id AS key", "-id AS value"),
        "key",
        "id",
    )
    result_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert (
        sorted(result_pdf.id) == list(range(9000))
        and (result_pdf.value == -result_pdf.key).all()
    )
    assert result_pdf.task.value_counts().max() < 4000


def test_rows_with_null_and_duplicate_ids_are_preserved(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_IDS)
    assert collect_sorted_tuples(
        simhash.group_by_simhash(docs_df), "doc_id", "component_id"
    ) == sort_rows((row[0],) * 2 for row in EDGE_CASE_IDS)


def test_dedup_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_IDS, (None, EDGE_CASE_IDS[0][1], "a")]
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_sorted_tuples(
        deduped_df, "doc_id", "text", "source"
    ) == sort_rows(EDGE_CASE_IDS[1:])


def test_empty_input_returns_no_groups(spark):
    assert simhash.group_by_simhash(make_documents_df(spark, [])).isEmpty()


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        simhash.group_by_simhash(make_documents_df(spark, []), max_distance=4)
