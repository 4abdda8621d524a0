from collections import defaultdict

import pytest

from quarterwatch.llm.exact_dedup import (
    content_defined_chunks,
    drop_exact_duplicates,
    group_exact_duplicates,
)
from quarterwatch.llm.queries import exact_duplicate_groups
from tests.compare import DuckDbOracle, assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    make_document_rows,
    generate_text,
)
from tests.rows import collect_sorted_tuples


def collect_chunks(spark, rows, chunk_bytes) -> dict[int, list[str]]:
    chunks_by_doc = defaultdict(list)
    for doc_id, _, chunk in collect_sorted_tuples(
        content_defined_chunks(make_documents_df(spark, rows), chunk_bytes)
    ):
        chunks_by_doc[doc_id].append(chunk)
    return chunks_by_doc


def test_groups_match_full_text_comparison(spark, corpus_dir):
    assert_same_rows(
        exact_duplicate_groups(spark, corpus_dir),
        DuckDbOracle(corpus_dir)["exact_duplicate_groups"],
    )


def test_chunks_reconstruct_text_and_have_bounded_size(spark):
    rows = [*EDGE_CASE_TEXTS, (1, "ab" * 200_000, "a"), (2, "." * 1000, "a")]
    chunks = collect_chunks(spark, rows, chunk_bytes=10**9)
    assert {doc_id: "".join(parts) for doc_id, parts in chunks.items()} == {
        row[0]: row[1] or "" for row in rows
    }
    assert len(chunks[1]) > 3


def test_insertion_changes_only_adjacent_chunks(spark):
    chunks = collect_chunks(
        spark,
        make_document_rows([LONG_TEXT, "A new opening " + LONG_TEXT]),
        chunk_bytes=1000,
    )
    assert len(chunks[0]) > 100 and len(set(chunks[0]) - set(chunks[1])) <= 2


@pytest.mark.parametrize("digest_bits", [1, 64])
def test_hash_collisions_and_reordered_chunks_do_not_merge_texts(spark, digest_bits):
    texts = [
        "a.b.",
        "b.a.",
        "a.b.a.",
        "a.a.b.",
        "a.b. ",
        "A.b.",
        *(generate_text(seed, 9) for seed in range(30)),
    ]
    texts += texts[:3] + texts[:1] * 600
    groups_df = group_exact_duplicates(
        make_documents_df(spark, make_document_rows(texts)),
        chunk_bytes=1,
        digest_bits=digest_bits,
    )
    keep_ids = {text: doc_id for doc_id, text in enumerate(texts)}
    assert collect_sorted_tuples(groups_df) == [
        (doc_id, keep_ids[text], texts.count(text), doc_id == keep_ids[text])
        for doc_id, text in enumerate(texts)
    ]


def test_groups_include_rows_with_null_and_duplicate_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (1, "b"),
        (2, "b"),
        (None, None),
        (None, ""),
    ]
    groups_df = group_exact_duplicates(
        make_documents_df(spark, [(*row, "a") for row in rows])
    )
    assert collect_sorted_tuples(
        groups_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 2, False),
        (None, None, 2, True),
        (None, 1, 3, False),
        (1, 1, 3, False),
        (1, 1, 3, True),
        (1, 2, 2, False),
        (2, 2, 2, True),
    ]


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_IDS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "text", "source", "kept"
    ) == sort_rows((*row, "extra") for row in EDGE_CASE_IDS[1:])


def test_empty_input_returns_no_groups(spark):
    assert group_exact_duplicates(make_documents_df(spark, [])).isEmpty()
