from collections import Counter

import numpy as np
import pytest

from quarterwatch.llm.quality_rules import (
    BAD,
    GOOD,
    RULES,
    fit_label_model,
    apply_quality_rules,
    text_statistics,
)
from quarterwatch.llm.queries import rule_verdicts
from tests.compare import DuckDbOracle, assert_same_rows
from tests.llm.corpora import EDGE_CASE_IDS, make_documents_df, make_document_rows
from tests.rows import get_physical_plan, collect_sorted_tuples


def test_statistics_match_reference_sql(spark, corpus_dir):
    expected = DuckDbOracle(corpus_dir)["text_statistics"]
    verdicts_df = rule_verdicts(spark, corpus_dir)
    assert_same_rows(verdicts_df.select(*expected.column_names), expected)
    assert verdicts_df.where("kept AND base_failed").isEmpty()


def test_statistics_match_known_values_without_python_udfs(spark):
    texts = ["a b c x a b c", "a a a a", "a b a b", "é#\n\n \né#\nÉ|", None]
    stats_df = text_statistics(make_documents_df(spark, make_document_rows(texts)))
    assert collect_sorted_tuples(
        stats_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ) == [
        (0, 7, 7, 0, 0, 6),
        (1, 4, 4, 0, 0, 4),
        (2, 4, 4, 0, 0, 0),
        (3, 3, 6, 3, 1, 0),
        (4, 0, 0, 0, 0, 0),
    ]
    assert "Python" not in get_physical_plan(
        stats_df
    ) and "Arrow" not in get_physical_plan(stats_df)


def test_label_model_learns_accuracies_unsupervised_and_beats_all_rules_baseline():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.85, 0.7, 0.55])
    true_labels = np.where(rng.random(30_000) < 0.75, GOOD, BAD)
    votes = np.where(
        rng.random((len(true_labels), 5)) < accuracies,
        true_labels[:, None],
        -true_labels[:, None],
    )
    votes = [tuple(row) for row in (votes * (rng.random(votes.shape) < 0.8)).tolist()]
    model = fit_label_model(Counter(votes), 5)
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    model_accuracy = np.mean(
        [
            (model.posterior(row) >= 0.5) == (label == GOOD)
            for row, label in zip(votes, true_labels)
        ]
    )
    baseline_accuracy = np.mean(
        [(BAD not in row) == (label == GOOD) for row, label in zip(votes, true_labels)]
    )
    assert model_accuracy > 0.94 > 0.7 > baseline_accuracy


def test_verdicts_agree_with_unseen_labels(spark, data_root):
    input_dir = data_root / "sf0.01"
    verdicts_df, model = apply_quality_rules(
        spark.read.parquet(f"{input_dir}/documents.parquet")
    )
    labeled_pdf = (
        verdicts_df.join(spark.read.parquet(f"{input_dir}/labels.parquet"), "doc_id")
        .where("n_words >= 50")
        .toPandas()
    )
    assert (
        labeled_pdf[labeled_pdf.quality == 1].kept.mean() > 0.97
        and labeled_pdf[labeled_pdf.quality == 0].kept.mean() < 0.1
    )
    assert list(labeled_pdf.quality_probability) == pytest.approx(
        [model.posterior(votes) for votes in labeled_pdf.votes]
    )


def test_rows_with_null_and_duplicate_ids_are_preserved(spark):
    verdicts_df, _ = apply_quality_rules(make_documents_df(spark, EDGE_CASE_IDS))
    assert collect_sorted_tuples(verdicts_df, "doc_id", "kept") == [
        (None, False),
        (None, True),
        (1, True),
        (1, True),
        (2, True),
        (2, True),
    ]


def test_empty_input_returns_prior_model(spark):
    verdicts_df, model = apply_quality_rules(make_documents_df(spark, []))
    assert verdicts_df.isEmpty() and model.good_share == 0.5


def test_rejects_too_many_rules(spark):
    with pytest.raises(ValueError, match="rules"):
        apply_quality_rules(make_documents_df(spark, []), RULES * 2)
