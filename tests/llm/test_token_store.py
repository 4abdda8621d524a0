import dataclasses
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from quarterwatch.llm import rans
from quarterwatch.llm.queries import stored_token_ids
from quarterwatch.llm.token_store import (
    read_token_range,
    read_token_store,
    write_token_store,
)
from tests.llm.corpora import EDGE_CASE_IDS, make_documents_df, pack_ids, sort_rows
from tests.rows import collect_sorted_tuples


def make_skewed_ids(count: int) -> tuple[np.ndarray, rans.RansCoder]:
    ids = np.random.default_rng(count).zipf(1.3, count) % 70_000
    return ids, rans.RansCoder(rans.scale_frequencies(np.bincount(ids)))


@pytest.mark.parametrize(
    "count", [1, 31, 33, rans.BLOCK_TOKENS, 3 * rans.BLOCK_TOKENS + 5]
)
def test_encode_decode_round_trip(count):
    ids, coder = make_skewed_ids(count)
    assert np.array_equal(coder.decode(coder.encode(ids)), ids)


def test_rare_token_in_huge_corpus_round_trips():
    frequencies = rans.scale_frequencies(np.array([10**14, 0, 1]))
    assert frequencies.tolist() == [2**rans.SCALE_BITS - 1, 0, 1]
    ids = np.array([2] * 500 + [0] * 500 + [2, 0] * 500)
    coder = rans.RansCoder(frequencies)
    assert np.array_equal(coder.decode(coder.encode(ids)), ids)


def test_encoded_size_is_close_to_entropy():
    ids, coder = make_skewed_ids(20 * rans.BLOCK_TOKENS)
    blocks = coder.encode(ids)
    entropy_bits = -np.log2(np.bincount(ids)[ids] / len(ids)).sum()
    assert (
        entropy_bits
        < 8 * (blocks.words.nbytes + blocks.states.nbytes)
        < 1.03 * entropy_bits
    )


def test_corruption_is_detected_and_isolated_to_one_block():
    ids, coder = make_skewed_ids(3 * rans.BLOCK_TOKENS)
    blocks = coder.encode(ids)
    # Corrupt the second block by flipping one bit.
    words = blocks.words.copy()
    words[blocks.word_starts[1] + 9] ^= 1
    corrupted = dataclasses.replace(blocks, words=words)
    with pytest.raises(rans.CorruptBlockError, match="block 1"):
        coder.decode(corrupted)
    assert np.array_equal(
        coder.decode(corrupted.part(2, 3)), ids[2 * rans.BLOCK_TOKENS :]
    )


def test_full_and_range_reads_match_corpus(
    spark, corpus_dir, corpus, encode, tmp_path, monkeypatch
):
    monkeypatch.setattr("quarterwatch.llm.tokens.BATCH_BYTES", 100_000)
    ids = [[*encode(text), 0] for _, text, _ in corpus]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, len(doc_tokens), zlib.crc32(pack_ids(doc_tokens)))
        for row, start, doc_tokens in zip(corpus, starts, ids)
    ]
    assert (
        collect_sorted_tuples(stored_token_ids(spark, corpus_dir, str(tmp_path)))
        == expected
    )

    chunks = collect_sorted_tuples(
        read_token_range(spark, str(tmp_path), 70_001, 300_000)
    )
    assert b"".join(chunk for _, chunk in chunks) == pack_ids(
        np.concatenate(ids)[70_001:300_000]
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_IDS])
def test_handles_empty_input_and_null_and_duplicate_ids(
    spark, vocabulary, encode, tmp_path, rows
):
    write_token_store(
        make_documents_df(spark, rows), str(tmp_path), vocabulary, end_id=0
    )
    actual = collect_sorted_tuples(
        read_token_store(spark, str(tmp_path)), "start", "doc_id", "ids"
    )
    assert [row[1:] for row in actual] == [
        (doc_id, pack_ids([*encode(text), 0])) for doc_id, text, _ in sort_rows(rows)
    ]


def test_rows_with_null_ids_are_distributed_across_shards(
    spark, vocabulary, encode, tmp_path
):
    texts = sorted(f"text {i}" for i in range(300))
    write_token_store(
        make_documents_df(spark, [(None, text, "a") for text in texts]),
        str(tmp_path),
        vocabulary,
        end_id=0,
    )
    actual = collect_sorted_tuples(
        read_token_store(spark, str(tmp_path)), "start", "ids"
    )
    assert [ids for _, ids in actual] == [
        pack_ids([*encode(text), 0]) for text in texts
    ]
    assert len(list(tmp_path.glob("frames/shard=*"))) > 1


def test_reading_incomplete_store_raises(spark, tmp_path):
    (tmp_path / "frames").mkdir()
    with pytest.raises(AnalysisException, match="frequencies"):
        read_token_store(spark, str(tmp_path))
