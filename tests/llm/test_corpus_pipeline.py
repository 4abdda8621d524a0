from collections import Counter

import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from quarterwatch.llm.steps import stored
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_IDS,
    make_documents_df,
    generate_text,
)
from tests.rows import make_arrow_table, collect_sorted_tuples

BASE_TEXT = generate_text(5, 3000)
# Synthetic rows: two exact duplicates, a near-duplicate of them, and a spam document.
INJECTED_DOCUMENTS = [
    (1000, BASE_TEXT, "a"),
    (1001, BASE_TEXT, "a"),
    (1002, BASE_TEXT + " end", "a"),
    (1003, "BUY!! NOW!! " * 99, "a"),
]


@pytest.fixture(scope="module")
def results(spark, corpus, corpus_dir):
    """Return the input DataFrame followed by the output of each pipeline stage."""
    edge_case_rows = [
        (doc_id and doc_id + 2000, text, source)
        for doc_id, text, source in EDGE_CASE_IDS
    ]
    stage_dfs = [make_documents_df(spark, corpus + INJECTED_DOCUMENTS + edge_case_rows)]
    for _, stage in STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], corpus_dir)))
    return stage_dfs


def test_schema_is_preserved_until_packing(results):
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])


def test_each_filter_takes_effect_in_its_own_stage(results):
    remaining_ids = [
        collect_sorted_tuples(
            df.filter("doc_id BETWEEN 1000 AND 1003"), "doc_id - 1000"
        )
        for df in results[1:4]
    ]
    assert remaining_ids == [[(0,), (1,), (2,)], [(1,), (2,)], [(1,)]]
    assert results[3].count() > 0.7 * results[0].count()


def test_all_sampled_copies_are_packed(results, encode):
    mixed_rows = collect_sorted_tuples(results[4], "doc_id", "text")
    assert set(Counter(mixed_rows).values()) == {1, 2} and set(mixed_rows) <= set(
        collect_sorted_tuples(results[3], "doc_id", "text")
    )
    expected = Counter()
    for doc_id, text in mixed_rows:
        expected[doc_id] += len(encode(text)) + 1
    assert (
        dict(collect_sorted_tuples(results[5].groupBy("doc_id").sum("length")))
        == expected
    )


def test_empty_input_returns_empty_output(spark, tmp_path):
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, []), tmp_path / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int", []), tmp_path / "labels.parquet"
    )
    pieces_df = run(spark, str(tmp_path))
    assert pieces_df.isEmpty() and "sequence_id" in pieces_df.columns
