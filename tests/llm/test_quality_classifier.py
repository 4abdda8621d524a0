import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from quarterwatch.llm import corpus, quality_classifier, recipe
from quarterwatch.llm.attention import fit_attention_model
from quarterwatch.llm.passages import PASSAGE_BYTES, encode_passages
from quarterwatch.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    with_quality_score,
)
from quarterwatch.llm.queries import quality_scores
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    is_held_out,
    make_document_rows,
    generate_text,
)
from tests.rows import make_df, collect_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_held_out_labels_are_predicted(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    scores_pdf = (
        quality_scores(spark, input_dir)
        .join(spark.read.parquet(f"{input_dir}/labels.parquet"), "doc_id")
        .toPandas()
    )
    assert list(scores_pdf.held_out) == [
        is_held_out(doc_id, 5) for doc_id in scores_pdf.doc_id
    ]
    assert (scores_pdf.predicted == (scores_pdf.score >= 0.3)).all()
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    assert held_out_pdf[held_out_pdf.quality == 1].predicted.mean() > 0.97
    assert held_out_pdf[held_out_pdf.quality == 0].predicted.mean() < 0.15


def test_model_is_independent_of_held_out_labels_and_partitioning(spark, corpus_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "quality", col("quality").bitwiseXOR(corpus.is_held_out(5).cast("int"))
    )
    baseline = recipe.train_quality_model(docs_df, labels_df)
    retrained = recipe.train_quality_model(docs_df.repartition(5), flipped_df)
    assert all(
        np.array_equal(baseline.weights[name], retrained.weights[name])
        for name in baseline.weights
    )


def test_attention_detects_key_instance_in_bag():
    rng = np.random.default_rng(0)
    instances = rng.normal(size=(1200, 20, 4))
    labels = rng.integers(2, size=1200)
    instances[labels == 0, 7, 0] += 5
    model = fit_attention_model(
        instances[:800].reshape(-1, 4), np.full(800, 20), labels[:800]
    )
    probs = model.probabilities(
        [(np.repeat(np.arange(400), 20), instances[800:].reshape(-1, 4))], 400
    )
    mean_pooling_preds = instances[800:, :, 0].mean(axis=1) < 5 / 20 / 2
    assert (
        np.mean((probs > 0.5) == labels[800:])
        > 0.93
        > 0.8
        > np.mean(mean_pooling_preds == labels[800:])
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    instances = rng.normal(size=(9, 5))
    bag_sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])
    model = fit_attention_model(instances[:0], bag_sizes[:0], labels[:0])
    for weights in model.weights.values():
        weights += rng.normal(0, 0.3, weights.shape)

    def compute_perturbed_loss(name: str, delta: np.ndarray) -> float:
        model.weights[name] += delta
        probs = model.probabilities(
            [(np.repeat(np.arange(3), bag_sizes), instances)], 3
        )
        model.weights[name] -= delta
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, gradient in model.gradients(instances, bag_sizes, labels).items():
        delta = rng.normal(0, 1e-5, gradient.shape)
        central_difference = (
            compute_perturbed_loss(name, delta) - compute_perturbed_loss(name, -delta)
        ) / 2
        assert central_difference == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_passage_encodings_cover_full_text_and_are_independent_of_batching():
    texts = ["ends in a word", "", LONG_TEXT, "x", ""]
    row_indices, batched = map(np.concatenate, zip(*encode_passages(pa.array(texts))))
    unbatched = [
        vectors for text in texts for _, vectors in encode_passages(pa.array([text]))
    ]
    assert np.array_equal(batched, np.concatenate(unbatched))
    assert np.bincount(row_indices).tolist() == [
        1,
        1,
        -(-len(LONG_TEXT.encode()) // PASSAGE_BYTES),
        1,
        1,
    ]


def test_training_sample_respects_document_and_passage_limits(spark):
    docs_df = make_documents_df(spark, make_document_rows([LONG_TEXT] + ["short"] * 20))
    labels_df = make_df(spark, LABEL_SCHEMA, [(doc_id, 1) for doc_id in range(30)])
    assert (
        len(
            quality_classifier._select_training_sample(
                docs_df, labels_df, max_documents=5, max_passages=10**6, seed=0
            )
        )
        == 5
    )
    sample = quality_classifier._select_training_sample(
        docs_df, labels_df, max_documents=99, max_passages=50, seed=0
    )
    assert sorted(sample["doc_id"].to_pylist()) == list(range(1, 21))


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    # The uppercase texts are synthetic low-quality examples.
    training_rows = [
        (i, generate_text(i, 80).upper() if i % 2 else generate_text(i, 80), "a")
        for i in range(10, 50)
    ]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 1),
        (2, 1),
        (900, 1),
        (12345, 0),
        (903, 7),
    ]
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(i, 1 - i % 2) for i in range(10, 50)] + edge_case_labels
    )
    docs_df = make_documents_df(spark, training_rows + EDGE_CASE_TEXTS + EDGE_CASE_IDS)
    model = fit_quality_model(docs_df, labels_df)
    scores = collect_sorted_tuples(
        with_quality_score(docs_df, model), "doc_id", "score"
    )
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[900] == pytest.approx(dict(scores)[901])
    filtered_df = drop_low_quality(docs_df, model, 0.3).where(
        "doc_id BETWEEN 10 AND 49"
    )
    assert collect_sorted_tuples(filtered_df, "doc_id", "score") == [
        (i, "extra") for i in range(10, 50, 2)
    ]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_IDS])
def test_scores_default_to_one_half_without_labels(spark, rows):
    docs_df = make_documents_df(spark, rows)
    model = fit_quality_model(docs_df, make_df(spark, LABEL_SCHEMA, []))
    assert collect_sorted_tuples(with_quality_score(docs_df, model), "score") == [
        (0.5,)
    ] * len(rows)
