"""A quality classifier that learns passage-level attention from document-level labels.

Each document is a bag of passages. The model is trained on a bounded sample of labelled documents and
has a few thousand weights. Scoring reads every passage of every document and requires no shuffle.
"""

import logging

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    greatest,
    lit,
    octet_length,
    xxhash64,
)

from quarterwatch.llm.arrays import to_binary_column, lengths_to_offsets, flatten_bytes
from quarterwatch.llm.attention import AttentionModel, fit_attention_model
from quarterwatch.llm.corpus import text_or_empty
from quarterwatch.llm.passages import FEATURE_COUNT, PASSAGE_BYTES, encode_passages
from quarterwatch.llm.steps import prepare_for_python_udf

log = logging.getLogger(__name__)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_passages: int = 60_000,
    seed: int = 0,
) -> AttentionModel:
    """Train a model to predict ``labels.quality`` (0 or 1 per ``doc_id``) from text alone.

    The sample is the first ``max_documents`` labelled documents in a seeded random order, skipping any
    that would take the total over ``max_passages``. Each passage uses about 750 bytes of memory.
    Labels with a null id, a null value or no matching document are ignored. Duplicate ids resolve to
    the minimum label and the maximum text. If there are no labels, the model scores every text 0.5.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sample_labels = _select_training_sample(
        texts, labels, max_documents, max_passages, seed
    )
    if not sample_labels:
        log.warning("No document has a quality label; every text will score 0.5")
        return fit_attention_model(
            np.empty((0, FEATURE_COUNT)), np.empty(0, int), np.empty(0), seed
        )
    sample = (
        texts.join(
            broadcast(docs.sparkSession.createDataFrame(sample_labels)), "doc_id"
        )
        .groupBy("doc_id", "quality")
        .agg(F.max("text").alias("text"))
        .select(
            "doc_id",
            "quality",
            arrow_udf(_passage_vectors, "binary")("text").alias("vectors"),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    data, bounds = flatten_bytes(sample["vectors"])
    vectors = data.view(np.float32).reshape(-1, FEATURE_COUNT)
    return fit_attention_model(
        vectors,
        np.diff(bounds) // vectors[0].nbytes,
        sample["quality"].to_numpy(),
        seed,
    )


def with_quality_score(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add or replace ``score``, the probability that the document as a whole is high quality.

    Null text is treated as empty and scored as a single empty passage. Rows are scored independently,
    so ids may be null or duplicated, and identical texts get the same score up to rounding.
    """
    return prepare_for_python_udf(docs).withColumn(
        "score", _make_score_udf(model)(text_or_empty())
    )


def drop_low_quality(
    docs: DataFrame, model: AttentionModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    return prepare_for_python_udf(docs).filter(
        _make_score_udf(model)(text_or_empty()) >= min_score
    )


def _make_score_udf(model: AttentionModel):
    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(encode_passages(texts), len(texts)))

    return quality_score


def _select_training_sample(
    texts: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_passages: int,
    seed: int,
) -> pa.Table:
    """Return the ``doc_id`` and ``quality`` of the documents sampled for training."""
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    passage_count = greatest(ceil(octet_length("text") / PASSAGE_BYTES), lit(1))
    doc_sizes = texts.groupBy("doc_id").agg(F.max(passage_count).alias("passages"))
    candidates = (
        doc_sizes.join(valid_labels, "doc_id")
        .orderBy(xxhash64("doc_id", lit(seed)))
        .limit(max_documents)
        .toArrow()
    )
    selected_rows = []
    remaining_passages = max_passages
    for row, size in enumerate(candidates["passages"].to_pylist()):
        if size <= remaining_passages:
            selected_rows.append(row)
            remaining_passages -= size
    return pc.take(
        candidates.select(["doc_id", "quality"]), pa.array(selected_rows, pa.int64())
    )


def _passage_vectors(texts: pa.Array) -> pa.Array:
    rows, vectors = map(np.concatenate, zip(*encode_passages(texts)))
    return to_binary_column(
        vectors, lengths_to_offsets(np.bincount(rows) * FEATURE_COUNT)
    )
