import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from quarterwatch.llm import sorted_runs, suffix_dedup
from quarterwatch.llm.anchored_suffixes import AnchorLayout, generate_anchored_suffixes
from quarterwatch.llm.queries import repeated_passages
from quarterwatch.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_IDS,
    make_documents_df,
    make_document_rows,
    generate_text,
    sha256,
)
from tests.rows import collect_sorted_tuples


def deduplicate_brute_force(rows, window_size: int) -> list[tuple]:
    """Remove previously seen byte windows and return (doc_id, n_bytes, spans, kept). Rows must be in ascending order."""
    seen, results = set(), []
    for doc_id, text, _ in rows:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                removal_mask[start : start + window_size] = b"x" * window_size
            seen.add(window)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def make_front_coded_runs(run_sizes, width=24) -> tuple[np.ndarray, list[bytes]]:
    """Return strings with long common prefixes and duplicates, along with their front-coded sorted runs."""
    strings = (np.random.default_rng(0).random((sum(run_sizes), width)) < 0.1).astype(
        np.uint8
    ) * 200
    origins = np.zeros(len(strings), sorted_runs.ORIGIN_DTYPE)
    origins["doc_id"] = np.arange(len(strings))
    run_indices = np.split(np.arange(len(strings)), np.cumsum(run_sizes)[:-1])
    return strings, [
        sorted_runs.front_code(sorted_runs.sort_run(strings[indices], origins[indices]))
        for indices in run_indices
    ]


@pytest.mark.parametrize("sizes", [[1], [700], [1, 1], [300, 1, 900], [40] * 37])
def test_merge_sorts_strings_and_computes_common_prefix_lengths(sizes):
    strings, runs = make_front_coded_runs(sizes)
    merged = sorted_runs.merge_front_coded(runs, strings.shape[1])
    expected = sorted(map(bytes, strings))
    assert (
        list(map(bytes, merged.strings))
        == list(map(bytes, strings[merged.origins["doc_id"]]))
        == expected
    )
    assert sorted(merged.origins["doc_id"]) == list(range(len(strings)))
    assert merged.shared.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]


def test_merge_skips_known_common_prefixes(monkeypatch):
    original_compare = sorted_runs.LoserTrees.compare_from
    matched_bytes = []

    def spy_compare_from(self, left, right, known_lcp):
        left_wins, lcp = original_compare(self, left, right, known_lcp)
        matched_bytes.append((lcp - known_lcp).sum())
        return left_wins, lcp

    monkeypatch.setattr(sorted_runs.LoserTrees, "compare_from", spy_compare_from)
    monkeypatch.setattr(sorted_runs, "_STRINGS_PER_LANE", 10_000)
    strings, runs = make_front_coded_runs([100] * 8)
    lcp_sum_before = sum(
        sorted_runs.merge_front_coded([run], strings.shape[1]).shared.sum()
        for run in runs
    )
    lcp_sum_after = sorted_runs.merge_front_coded(runs, strings.shape[1]).shared.sum()
    assert sum(matched_bytes) == lcp_sum_after - lcp_sum_before


def test_corpus_dedup_matches_brute_force(spark, corpus_dir, corpus):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in deduplicate_brute_force(corpus, 100)
    ]
    assert collect_sorted_tuples(repeated_passages(spark, corpus_dir)) == expected


def test_removes_repeats_at_minimum_length_and_keeps_shorter_ones(spark):
    base_text = generate_text(1, 300).encode("ascii", "ignore").decode()
    texts = [
        base_text,
        *(
            f"<{base_text[start : start + 100 - start % 2]}>"
            for start in range(0, 1000, 7)
        ),
        base_text[:60],
        base_text[60:120],
    ]
    actual = collect_sorted_tuples(
        remove_repeated_passages(make_documents_df(spark, make_document_rows(texts)))
    )
    assert actual == deduplicate_brute_force(make_document_rows(texts), 100)
    assert (actual[1][3], actual[2][2], actual[-1][2]) == (b"<>", [], [])


@pytest.mark.parametrize(
    ("window", "run_strings", "fan_out"),
    [(12, 200_000, 256), (12, 300, 3), (100, 300, 2)],
)
def test_merge_levels_and_hot_anchors_do_not_affect_results(
    spark, window, run_strings, fan_out
):
    rng = random.Random(window)
    phrases = [
        "".join(rng.choices("ab\x00é", k=rng.randrange(1, window))) for _ in range(12)
    ]
    rows = make_document_rows(
        "".join(rng.choices(phrases, k=rng.randrange(12))) for _ in range(400)
    )
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, rows), window, run_strings, fan_out
    )
    assert collect_sorted_tuples(deduped_df) == deduplicate_brute_force(rows, window)


def test_passes_are_balanced_and_process_each_suffix_once():
    batch = pa.record_batch(
        {
            "doc_id": np.arange(50),
            "text": [generate_text(seed, 2000) for seed in range(50)],
        }
    )
    layout = AnchorLayout(100, buckets=4)
    no_hot_anchors = np.empty(0, np.uint64)

    def collect_origins(suffix_batches) -> np.ndarray:
        return np.concatenate([origins for _, origins in suffix_batches])

    all_origins = collect_origins(
        generate_anchored_suffixes([batch], layout, no_hot_anchors)
    )
    origins_by_pass = [
        collect_origins(
            suffix_dedup._SuffixPass(layout, pass_index, 3).suffixes(
                [batch], no_hot_anchors
            )
        )
        for pass_index in range(3)
    ]
    key_fields = ["doc_id", "position"]
    assert sorted(np.concatenate(origins_by_pass)[key_fields].tolist()) == sorted(
        all_origins[key_fields].tolist()
    )
    assert all(
        len(origins) < 0.36 * len(all_origins)
        and set(origins["bucket"]) == {0, 1, 2, 3}
        for origins in origins_by_pass
    )


def test_hot_anchor_suffixes_are_distributed_across_buckets(spark):
    line = generate_text(0, 20)[:90]
    texts = [f"{doc_id * 7919:08}{line}{doc_id:08}" for doc_id in range(2000)]
    layout = AnchorLayout(100, buckets=20)
    batch = pa.record_batch({"doc_id": np.arange(2000), "text": texts})

    def compute_max_bucket_fraction(hot_anchors: np.ndarray) -> float:
        """Return the largest bucket's fraction of distinct strings, since duplicates are dropped before any shuffle."""
        strings, origins = map(
            np.concatenate,
            zip(*generate_anchored_suffixes([batch], layout, hot_anchors)),
        )
        buckets = origins["bucket"][np.unique(strings, axis=0, return_index=True)[1]]
        return np.bincount(buckets).max() / len(buckets)

    docs_df = make_documents_df(spark, make_document_rows(texts)).select(
        "doc_id", col("text").cast("binary")
    )
    assert (
        compute_max_bucket_fraction(
            suffix_dedup._find_hot_anchors(docs_df, layout, run_strings=500)
        )
        < 0.07
    )
    assert compute_max_bucket_fraction(np.empty(0, np.uint64)) > 0.3


def test_rows_with_null_and_duplicate_ids_are_treated_as_separate_documents(spark):
    rows = [
        *EDGE_CASE_IDS,
        (None, generate_text(1, 80), "a"),
        (2, generate_text(3, 70), "a"),
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0], sha256(row[1])))
    actual_columns = (
        remove_repeated_passages(make_documents_df(spark, rows))
        .toArrow()
        .to_pydict()
        .values()
    )
    assert sorted(zip(*actual_columns), key=repr) == sorted(
        deduplicate_brute_force(rows, 100), key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
