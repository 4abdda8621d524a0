"""Cost-balanced packing of documents into training sequences.

With attention masked to each piece, a piece of n tokens costs n + w * n ** 2. Sequences of equal
length can therefore vary widely in cost, and the most expensive one bottlenecks a training step.
Pieces are assigned greedily, longest first, to the lowest-cost sequence with enough capacity.
"""

import heapq
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)

from quarterwatch.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    rebatch,
    release_freed_memory,
)
from quarterwatch.llm.corpus import text_or_empty
from quarterwatch.llm.steps import prepare_for_python_udf
from quarterwatch.llm.tokens import Vocabulary, tokenize
from quarterwatch.session import task_count

# A transformer layer of width d takes 24 d^2 operations per token and 4 d per token pair; here d is 1,024.
QUADRATIC_WEIGHT = 1 / (6 * 1024)
# Bytes of token ids packed together as one pool. Each pool needs less than one sequence of padding.
POOL_BYTES = 32 * 2**20

_CHUNK_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary"
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_PIECES_PER_BATCH = 1024
# Tokenization needs about 15 times the text size in working memory.
_TEXT_BYTES_PER_BATCH = 2 * 2**20


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    sequence_tokens: int = 2048,
    quadratic_weight: float = QUADRATIC_WEIGHT,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and pack them into sequences, returning one row per piece.

    ``doc_id``, ``start``, ``length`` and ``doc_tokens`` locate the piece in its document, and
    ``sequence_id`` and ``offset`` in its sequence. ``ids`` are little-endian unsigned 32-bit integers.
    Sequence ids are unique but not consecutive. A document is split only if it exceeds the sequence
    length or no sequence has enough capacity left. Token ids are shuffled once to balance partitions.

    Null or empty text produces only ``end_id``. Every row is packed, including duplicates (as in a
    multi-epoch mix) and rows with a null id. Length ties are broken by lowest ``doc_id``, and cost ties
    by lowest sequence index. Other columns are ignored, and empty input returns no rows.
    """
    id_type = vocabulary.id_type(end_id)
    num_partitions = task_count(docs)

    def tokenize_and_chunk(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, bounds in tokenize(
            batches, vocabulary, end_id, _TEXT_BYTES_PER_BATCH
        ):
            yield _split_into_chunks(doc_ids, token_ids, bounds, sequence_tokens)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_count = 0
        for pool in rebatch(batches, "ids", POOL_BYTES):
            release_freed_memory()
            data, bounds = flatten_bytes(pool["ids"])
            token_ids = data.view(id_type)
            bounds = bounds // id_type.itemsize
            assignments = np.array(
                pack_by_cost(
                    np.diff(bounds).tolist(), sequence_tokens, quadratic_weight
                )
            )
            local_sequence_ids = sequence_count + assignments[:, 0]
            sequence_count = local_sequence_ids[-1] + 1
            assignments[:, 0] = (
                local_sequence_ids * num_partitions + pool["task"][0].as_py()
            )
            for batch_start in range(0, len(assignments), _PIECES_PER_BATCH):
                yield _pieces(
                    pool,
                    token_ids,
                    bounds,
                    assignments[batch_start : batch_start + _PIECES_PER_BATCH],
                )
            del pool, data, token_ids
        release_freed_memory()

    texts = prepare_for_python_udf(
        docs.select(
            col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
        )
    )
    chunks = (
        texts.mapInArrow(tokenize_and_chunk, _CHUNK_SCHEMA)
        .repartition(num_partitions)
        .sortWithinPartitions("doc_id", "start", "ids")
    )
    return chunks.withColumn("task", spark_partition_id()).mapInArrow(
        pack_partition, _PIECE_SCHEMA
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, sequence_tokens: int = 2048
) -> DataFrame:
    """Return each ``sequence_id`` with its piece ``lengths`` (for the attention mask) and padded ``ids``.

    A sequence is padded to ``sequence_tokens`` unless its length is already a power of two.
    """
    grouped_df = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces"),
        F.sum("length").alias("tokens"),
    )
    padded_bytes = expr(
        f"int(4 * IF(bit_count(tokens) = 1, tokens, {sequence_tokens}))"
    )
    concatenated_ids = expr(
        "aggregate(pieces.ids, X'', (earlier, ids) -> concat(earlier, ids))"
    )
    padded_ids = rpad(concatenated_ids, padded_bytes, lit(pad_id.to_bytes(4, "little")))
    return grouped_df.select(
        "sequence_id", col("pieces.length").alias("lengths"), padded_ids.alias("ids")
    )


def pack_by_cost(
    lengths: list[int], capacity: int, quadratic_weight: float
) -> list[tuple[int, int, int, int, int]]:
    """Pack items into the fewest sequences, returning sorted (sequence, offset, item, start in item, length) tuples.

    An item that fits in no sequence is split: it fills the one with the most free space and the remainder is requeued.
    """
    item_heap = [(-length, item, 0) for item, length in enumerate(lengths)]
    heapq.heapify(item_heap)
    # Items are popped longest first, so a sequence that fits one can stay in `cost_heap` until it is selected.
    cost_heap = [
        (0.0, sequence, capacity)
        for sequence in range(math.ceil(sum(lengths) / capacity))
    ]
    free_space_heap, assignments = [], []
    while item_heap:
        negated_length, item, start = heapq.heappop(item_heap)
        length = -negated_length
        while free_space_heap and (-free_space_heap[0][0] >= length or not cost_heap):
            negated_free_space, cost, sequence = heapq.heappop(free_space_heap)
            heapq.heappush(cost_heap, (cost, sequence, -negated_free_space))
        cost, sequence, free_space = heapq.heappop(cost_heap)
        if free_space < length:
            heapq.heappush(item_heap, (free_space - length, item, start + free_space))
            length = free_space
        assignments.append((sequence, capacity - free_space, item, start, length))
        if free_space > length:
            heapq.heappush(
                free_space_heap,
                (
                    length - free_space,
                    cost + length + quadratic_weight * length**2,
                    sequence,
                ),
            )
    return sorted(assignments)


def _split_into_chunks(
    doc_ids: pa.Array, token_ids: np.ndarray, bounds: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    sizes = np.diff(bounds)
    counts = -(-sizes // max_tokens)
    rows = np.repeat(np.arange(len(sizes)), counts)
    starts = concat_ranges(np.zeros_like(counts), counts) * max_tokens
    chunks = to_binary_column(
        token_ids, np.append(bounds[rows] + starts, len(token_ids))
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "start": starts,
            "doc_tokens": sizes[rows],
            "ids": chunks,
        }
    )


def _pieces(
    pool: pa.RecordBatch,
    token_ids: np.ndarray,
    bounds: np.ndarray,
    assignments: np.ndarray,
) -> pa.RecordBatch:
    sequence_ids, offsets, items, starts, lengths = assignments.T
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].take(items),
            "start": pool["start"].to_numpy()[items] + starts,
            "length": lengths,
            "doc_tokens": pool["doc_tokens"].take(items),
            "sequence_id": sequence_ids,
            "offset": offsets,
            "ids": to_binary_column(
                token_ids[concat_ranges(bounds[items] + starts, lengths)].astype("<u4"),
                lengths_to_offsets(lengths),
            ),
        }
    )
