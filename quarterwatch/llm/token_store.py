"""Compressed token storage for training, holding all token ids of a corpus in ascending ``doc_id`` order.

A store is a directory with two Parquet tables, so Spark can commit and split its files on any file system.

``frames/shard=N``
    Each row is a frame of complete documents: ``start``, its token offset in the corpus; ``doc_ids``
    and ``lengths``; and its rANS blocks, as checkpoints (``states``, ``word_starts``), ``checksums``
    and ``words``. Shards, and the frames within them, are in ascending order.
``frequencies``
    The frequency table used to encode all blocks. It is written last and acts as the completion marker.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, posexplode, substring

from quarterwatch.llm import rans
from quarterwatch.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    flatten_bytes,
    to_list_column,
    list_values,
)
from quarterwatch.llm.corpus import text_or_empty
from quarterwatch.llm.steps import PARQUET_OPTIONS, stored
from quarterwatch.llm.tokens import Vocabulary, tokenize
from quarterwatch.session import temporary_folder, task_count

_DOCUMENT_FIELDS = (
    "shard int, start long, n_tokens long, doc_ids array<long>, lengths array<long>"
)
_RAW_FRAME_SCHEMA = f"{_DOCUMENT_FIELDS}, ids binary, counts array<long>"
_FRAME_SCHEMA = f"{_DOCUMENT_FIELDS}, states binary, word_starts array<long>, checksums array<long>, words binary"
_FREQUENCY_SCHEMA = "token_id long, frequency long"
_SHARD_BOUND_CHARS = 64


def write_token_store(
    docs: DataFrame, path: str, vocabulary: Vocabulary, end_id: int
) -> None:
    """Tokenize each document in full, append ``end_id``, and write the ids to a new store at ``path``.

    Texts are shuffled once and tokenized once. Null or empty text yields only ``end_id``. All rows
    are written, including duplicates; null ids sort first, and ties on id are broken by text.
    Other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    id_dtype = vocabulary.id_type(end_id)
    vocab_size = max(vocabulary.size, end_id + 1)
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    # Each task tokenizes its distinct words once, so larger shards reduce the total work.
    num_shards = max(spark.sparkContext.defaultParallelism, task_count(docs) // 2)
    # Include a text prefix in the range partition key to avoid skew from null or frequent ids.
    partitioned = texts.repartitionByRange(
        num_shards, "doc_id", substring("text", 1, _SHARD_BOUND_CHARS)
    )
    sorted_texts = partitioned.sortWithinPartitions("doc_id", "text")
    with temporary_folder(spark) as temp_dir:
        tokenized = sorted_texts.mapInArrow(
            lambda batches: _build_raw_frames(batches, vocabulary, end_id),
            _RAW_FRAME_SCHEMA,
        )
        raw_frames = stored(tokenized, temp_dir)
        frequencies = rans.scale_frequencies(
            _sum_by_index(raw_frames.select(posexplode("counts")), vocab_size)
        )
        shard_offsets = lengths_to_offsets(
            _sum_by_index(raw_frames.select("shard", "n_tokens"))
        )
        frames = raw_frames.drop("counts").mapInArrow(
            lambda batches: _encode_frames(
                batches, rans.RansCoder(frequencies), shard_offsets, id_dtype
            ),
            _FRAME_SCHEMA,
        )
        writer = frames.sortWithinPartitions("shard", "start").write.options(
            **PARQUET_OPTIONS
        )
        writer.parquet(f"{path}/frames", partitionBy="shard", compression="none")
    frequency_table = pa.table(
        {"token_id": np.arange(vocab_size), "frequency": frequencies}
    )
    spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
        f"{path}/frequencies"
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32) for each stored document.

    Frames are decoded in parallel. A checksum mismatch in any block fails the job.
    """
    frequencies = _read_frequencies(spark, path)

    def decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = rans.RansCoder(frequencies)
        for frame in _iter_rows(batches):
            lengths = list_values(frame["lengths"])
            offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": frame["doc_ids"].flatten(),
                    "start": frame["start"][0].as_py() + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": to_binary_column(
                        coder.decode(_frame_to_blocks(frame)), offsets
                    ),
                }
            )

    return _read_frames(spark, path).mapInArrow(
        decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Return the tokens at offsets ``[start, end)`` as rows of ``start`` and ``ids``, decoding only overlapping blocks."""
    frequencies = _read_frequencies(spark, path)

    def decode_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = rans.RansCoder(frequencies)
        for frame in _iter_rows(batches):
            frame_start = frame["start"][0].as_py()
            blocks = _frame_to_blocks(frame)
            low = max(start - frame_start, 0)
            high = min(end - frame_start, blocks.token_count)
            first_block, offset = divmod(low, rans.BLOCK_TOKENS)
            ids = coder.decode(blocks.part(first_block, -(-high // rans.BLOCK_TOKENS)))
            yield pa.record_batch(
                {
                    "start": [frame_start + low],
                    "ids": [ids[offset : offset + high - low].tobytes()],
                }
            )

    overlaps = (
        (col("start") < end)
        & (col("start") + col("n_tokens") > start)
        & lit(start < end)
    )
    return (
        _read_frames(spark, path)
        .filter(overlaps)
        .mapInArrow(decode_range, "start long, ids binary")
    )


def _build_raw_frames(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's uncompressed frames, each with a shard-relative ``start`` and ``counts`` per token id."""
    start = 0
    for doc_ids, ids, offsets in tokenize(batches, vocabulary, end_id):
        yield pa.record_batch(
            {
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "start": [start],
                "n_tokens": [len(ids)],
                "doc_ids": to_list_column(doc_ids),
                "lengths": to_list_column(np.diff(offsets)),
                "ids": [ids.tobytes()],
                "counts": to_list_column(np.bincount(ids)),
            }
        )
        start += len(ids)


def _encode_frames(
    batches: Iterable[pa.RecordBatch],
    coder: rans.RansCoder,
    shard_offsets: np.ndarray,
    id_dtype: np.dtype,
) -> Iterator[pa.RecordBatch]:
    for frame in _iter_rows(batches):
        blocks = coder.encode(flatten_bytes(frame["ids"])[0].view(id_dtype))
        yield pa.record_batch(
            {
                "shard": frame["shard"],
                "start": shard_offsets[frame["shard"].to_numpy()]
                + frame["start"].to_numpy(),
                **{name: frame[name] for name in ("n_tokens", "doc_ids", "lengths")},
                "states": [blocks.states.astype("<u8").tobytes()],
                "word_starts": to_list_column(blocks.word_starts),
                "checksums": to_list_column(blocks.checksums),
                "words": [blocks.words.tobytes()],
            }
        )


def _frame_to_blocks(frame: pa.RecordBatch) -> rans.Blocks:
    return rans.Blocks(
        frame["n_tokens"][0].as_py(),
        np.frombuffer(frame["states"][0].as_py(), "<u8").reshape(-1, rans.LANES),
        list_values(frame["word_starts"]),
        list_values(frame["checksums"]),
        np.frombuffer(frame["words"][0].as_py(), "<u4"),
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _sum_by_index(pairs: DataFrame, min_length: int = 0) -> np.ndarray:
    """Sum (index, value) rows into a dense array. Indices are token ids or shards, so the result is safe to collect."""
    totals = (
        pairs.toDF("place", "value")
        .groupBy("place")
        .agg(F.sum("value").alias("total"))
        .toArrow()
    )
    indices = totals["place"].to_numpy()
    sums = np.zeros(max(min_length, indices.max(initial=0) + 1), np.int64)
    sums[indices] = totals["total"].to_numpy()
    return sums


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_FRAME_SCHEMA).parquet(f"{path}/frames")


def _read_frequencies(spark: SparkSession, path: str) -> np.ndarray:
    table = (
        spark.read.schema(_FREQUENCY_SCHEMA).parquet(f"{path}/frequencies").toArrow()
    )
    return table.sort_by("token_id")["frequency"].to_numpy()
