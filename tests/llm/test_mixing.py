from collections import Counter

import pytest
from pyspark.sql.functions import col

from quarterwatch.llm.corpus import text_or_empty, word_count
from quarterwatch.llm.mixing import (
    Mixture,
    mix_sources,
    named_weights,
    plan_mix,
    with_source_targets,
)
from quarterwatch.llm.queries import source_mix
from quarterwatch.llm.recipe import MIXTURE
from tests.llm.corpora import EDGE_CASE_IDS, make_documents_df, sort_rows, words
from tests.rows import make_df, collect_sorted_tuples


def reference_mixing_targets(sizes: dict) -> dict:
    """Compute per-source targets, capping and redistributing the excess until no source exceeds its epoch limit."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(names)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weight for name, weight in weights.items() if name not in capped
        )
        targets = {
            name: capped.get(name, remaining_budget * weights[name] / uncapped_weight)
            for name in names
        }
        newly_capped = {
            name: 2 * sizes[name] for name in names if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def test_each_source_is_within_one_document_of_its_target(spark, corpus_dir, corpus):
    sizes = Counter()
    for _, text, source in corpus:
        sizes[source] += len(words(text))
    actual = source_mix(spark, corpus_dir).collect()
    assert sorted((row.doc_id, row.size) for row in actual) == [
        (row[0], len(words(row[1]))) for row in corpus
    ]
    for source, target in reference_mixing_targets(sizes).items():
        rows = [row for row in actual if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    sources_df = make_df(
        spark,
        "source_size bigint, weight double",
        [(0, 1.0), (10, 2.0), (30, 1.0), (60, 1.0)],
    )
    assert collect_sorted_tuples(with_source_targets(sources_df, 1.5, 2), "target") == [
        (0.0,),
        (20.0,),
        (60.0,),
        (70.0,),
    ]


def test_skewed_source_is_sampled_exactly_regardless_of_partitioning(
    spark, monkeypatch
):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "IF(id < 4000, 'hot', 'cold') AS source", "10 AS size"
    )

    def collect_mix_plan(seed: int, num_partitions: int) -> list[tuple]:
        mixture = Mixture(
            named_weights({"hot": 1}, others=2),
            budget_share=0.75,
            max_epochs=4,
            seed=seed,
        )
        return collect_sorted_tuples(
            plan_mix(docs_df.repartition(num_partitions), col("size"), mixture),
            "doc_id",
            "source",
            "copies",
        )

    baseline = collect_mix_plan(seed=0, num_partitions=2)
    copy_counts = Counter(row[1:] for row in baseline)
    assert copy_counts == {
        ("hot", 0): 2500,
        ("hot", 1): 1500,
        ("cold", 1): 1000,
        ("cold", 2): 1000,
    }
    assert collect_mix_plan(seed=1, num_partitions=2) != baseline
    monkeypatch.setattr("quarterwatch.llm.mixing.task_count", lambda _: 100)
    assert collect_mix_plan(seed=0, num_partitions=5) == baseline


def test_mix_includes_null_and_duplicate_ids_and_preserves_columns(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_IDS)
    mixed_df = mix_sources(
        docs_df,
        word_count(text_or_empty()),
        Mixture(MIXTURE.weigh, budget_share=5, max_epochs=2),
    )
    assert mixed_df.columns == docs_df.columns
    assert collect_sorted_tuples(
        mixed_df, "doc_id", "text", "source", "copies"
    ) == sort_rows((*row, "extra") for row in EDGE_CASE_IDS[:5] * 2)


def test_empty_input_returns_empty_mix(spark):
    assert plan_mix(
        make_documents_df(spark, []), word_count(text_or_empty()), MIXTURE
    ).isEmpty()
