import math
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterwatch.llm.packing import (
    pack_documents,
    build_padded_sequences,
    pack_by_cost,
)
from quarterwatch.llm.queries import packed_pieces
from tests.llm.corpora import EDGE_CASE_IDS, make_documents_df, pack_ids, sort_rows
from tests.rows import collect_sorted_tuples


def pack_brute_force(lengths, capacity, attention_weight):
    """Reference implementation of ``pack_by_cost`` that scans every sequence for each item."""
    costs, free_space = [0.0] * (num_sequences := math.ceil(sum(lengths) / capacity)), [
        capacity
    ] * num_sequences
    pending = [(-length, item, 0) for item, length in enumerate(lengths)]
    placements = []
    while pending:
        (neg_length, item, start), *pending = sorted(pending)
        length = min(-neg_length, max(free_space))
        sequence = min(
            (i for i in range(num_sequences) if free_space[i] >= length),
            key=costs.__getitem__,
        )
        placements.append(
            (sequence, capacity - free_space[sequence], item, start, length)
        )
        free_space[sequence] -= length
        costs[sequence] += length + attention_weight * length**2
        if length < -neg_length:
            pending.append((neg_length + length, item, start + length))
    return sorted(placements)


@settings(deadline=None)
@given(st.lists(st.integers(1, 32), max_size=40))
def test_items_are_assigned_to_lowest_cost_sequence_with_capacity(lengths):
    assert pack_by_cost(lengths, 32, 0.25) == pack_brute_force(lengths, 32, 0.25)


def test_attention_cost_outweighs_token_count():
    # After packing [10] and [6, 5], the first sequence has fewer tokens but a higher cost (110 vs. 72).
    assert {
        item: sequence for sequence, _, item, _, _ in pack_by_cost([10, 6, 5, 4], 16, 1)
    }[3] == 1
    assert {
        item: sequence for sequence, _, item, _, _ in pack_by_cost([10, 6, 5, 4], 16, 0)
    }[3] == 0


def test_every_token_is_packed_once_and_sequences_are_full(
    spark, corpus_dir, corpus, encode
):
    pieces = packed_pieces(spark, corpus_dir).collect()
    token_ids = {doc_id: [*encode(text), 1] for doc_id, text, _ in corpus}
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids[piece.doc_id]),
        ) and piece.length > 0
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            pack_ids(token_ids[piece.doc_id][piece.start : doc_offsets[piece.doc_id]])
        )
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.99 * 2048 * len(sequence_lengths)


def test_rows_with_null_and_duplicate_ids_are_all_packed(
    spark, vocabulary, encode, monkeypatch
):
    monkeypatch.setattr("quarterwatch.llm.packing.POOL_BYTES", 300)
    pieces = pack_documents(
        make_documents_df(spark, EDGE_CASE_IDS),
        vocabulary,
        end_id=1,
        sequence_tokens=50,
    ).collect()
    actual = [
        (piece.doc_id, piece.start + i, int(token_id))
        for piece in pieces
        for i, token_id in enumerate(np.frombuffer(piece.ids, "<u4"))
    ]
    expected = [
        (doc_id, i, token_id)
        for doc_id, text, _ in EDGE_CASE_IDS
        for i, token_id in enumerate([*encode(text), 1])
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    rows = [
        (0, 1, 2, pack_ids([6, 7])),
        (0, 0, 1, pack_ids([5])),
        (1, 0, 4, pack_ids([1, 2, 3, 4])),
    ]
    pieces_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    assert collect_sorted_tuples(
        build_padded_sequences(pieces_df, pad_id=9, sequence_tokens=8)
    ) == [
        (0, [1, 2], pack_ids([5, 6, 7, 9, 9, 9, 9, 9])),
        (1, [4], pack_ids([1, 2, 3, 4])),
    ]


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(make_documents_df(spark, []), vocabulary, end_id=1).isEmpty()
