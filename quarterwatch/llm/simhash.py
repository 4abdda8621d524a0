"""Near-duplicate detection with SimHash, using Golay-code fuzzy hashing to find candidate pairs.

A fingerprint has three segments. If two differ in three bits or fewer, then by the pigeonhole principle

* one segment is equal and another differs in at most one bit, or
* each segment differs in one bit, so one half of the second and one half of the third are equal.

Each combination defines a table of roughly 33-bit bucket keys: the equal bits, and a Golay index of the
segment that may differ in one bit. A fingerprint has a primary entry under its own index and probe
entries (``is_visitor``) under the nearby ones. Primary entries are compared with the rest of their
bucket by exact Hamming distance.

Fingerprints in an oversized bucket use longer keys instead, one for each way of masking three of the
sixteen nibbles. At most 4,096 fingerprints can share such a key. No matching pair is missed, and
the number of comparisons per fingerprint is bounded however dense its neighbourhood is.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr

from quarterwatch.llm import golay
from quarterwatch.llm.arrays import lengths_to_offsets, list_values, run_bounds, mix64
from quarterwatch.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_forests,
)
from quarterwatch.llm.corpus import (
    ascii_lower,
    with_row_key,
    text_or_empty,
    drop_by_keys,
    split_words,
)
from quarterwatch.llm.steps import prepare_for_python_udf, salted_join, stored
from quarterwatch.session import temporary_folder, repartition_small_input

MAX_DISTANCE = 3
# Bit ranges of the three fingerprint segments.
SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))
MAX_BUCKET_SIZE = 16**MAX_DISTANCE

_KEY_SCHEMA = "key long, is_visitor boolean, fingerprint long"
# Per-bit counters are one byte wide, so sum at most this many hashes at a time to avoid overflow.
_HASHES_PER_SUM = 255


def group_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, its 64-bit ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Each input row yields
    one output row, even if it is a duplicate or has a null id; a component with only null ids has a null id.
    Null and blank texts have fingerprint zero. Texts are never truncated, other columns are
    ignored, and empty input yields no rows.
    """
    return cluster_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add ``component_id`` to ``doc_id`` and ``fingerprint``. ``max_bucket`` does not affect the result."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    fingerprints = stored(fingerprints.select("doc_id", "fingerprint"))
    with temporary_folder(fingerprints.sparkSession) as temp_dir:
        distinct = stored(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
            temp_dir,
        )
        edges = stored(
            _build_similarity_edges(
                distinct.select("fingerprint"), max_distance, max_bucket, temp_dir
            ),
            temp_dir,
        )
        roots = connected_components(edges, temp_dir).withColumnRenamed(
            "node", "fingerprint"
        )
        with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        members = stored(with_roots, temp_dir)
        component_ids = members.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        lookup = stored(
            salted_join(members, component_ids, "root", "fingerprint").select(
                "fingerprint", "component_id"
            )
        )
    return salted_join(fingerprints, lookup, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the row with the minimum id in each component, preserving all columns.

    Exactly one row per component is kept, even with duplicate rows. A null id is kept only if all its ids are null.
    """
    keyed_docs = with_row_key(docs)
    clusters = group_by_simhash(
        keyed_docs.selectExpr("key AS doc_id", "text"), shingle_words, max_distance
    )
    return drop_by_keys(
        keyed_docs,
        stored(clusters.filter("doc_id != component_id").selectExpr("doc_id AS key")),
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the bits set in over half of the document's XXH64 shingle hashes.

    ASCII letters are lower-cased, and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    shingle_sql = ", ".join(
        f"get(words, start + {offset})" for offset in range(shingle_words)
    )
    hashes_sql = f"""IF(size(words) = 0, array(), transform(
        sequence(0, greatest(size(words) - {shingle_words}, 0)), start -> xxhash64(concat_ws(' ', {shingle_sql}))))"""
    texts = prepare_for_python_udf(docs.select("doc_id", "text"))
    tokenized = texts.select(
        "doc_id", split_words(ascii_lower(text_or_empty())).alias("words")
    )
    return tokenized.select(
        "doc_id",
        arrow_udf(_majority_bits, "long")(expr(hashes_sql)).alias("fingerprint"),
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    counts = pc.list_value_length(hashes).to_numpy()
    values = list_values(hashes).view(np.uint64)
    bounds = lengths_to_offsets(counts)
    chunk_bounds = np.union1d(bounds, np.arange(0, len(values), _HASHES_PER_SUM))
    sums = np.zeros((len(chunk_bounds), 8, 8), np.int64)
    for bit in range(8):
        packed_counts = np.add.reduceat(
            values >> bit & 0x0101010101010101, chunk_bounds[:-1]
        )
        sums[1:, :, bit] = packed_counts.view(np.uint8).reshape(-1, 8)
    bit_counts = np.diff(
        sums.reshape(-1, 64).cumsum(axis=0)[np.searchsorted(chunk_bounds, bounds)],
        axis=0,
    )
    return pa.array(
        np.packbits(2 * bit_counts > counts[:, None], axis=1, bitorder="little")
        .view(np.int64)
        .ravel()
    )


def _build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket: int, temp_dir: str
) -> DataFrame:
    """Build edges between distinct fingerprints, with the same connected components as the full similarity graph."""
    keys = repartition_small_input(fingerprints).mapInArrow(
        _generate_golay_keys, _KEY_SCHEMA
    )
    hot_keys = stored(
        keys.groupBy("key").count().filter(col("count") > max_bucket).select("key"),
        temp_dir,
    )
    if not hot_keys.isEmpty():
        members = (
            keys.join(hot_keys, "key", "left_semi").select("fingerprint").distinct()
        )
        keys = keys.join(hot_keys, "key", "left_anti").unionByName(
            members.mapInArrow(_generate_nibble_keys, _KEY_SCHEMA)
        )
    buckets = keys.repartition("key").sortWithinPartitions("key", "is_visitor")
    return buckets.mapInArrow(
        lambda batches: build_star_forests(_find_similar_pairs(batches, max_distance)),
        EDGE_SCHEMA,
    )


def _key_tables() -> list[tuple[range, int]]:
    """Return, for each table, the segment that may differ in one bit and the mask of bits that must match."""
    first, *others = SEGMENTS
    halves = [(bits[: len(bits) // 2], bits[len(bits) // 2 :]) for bits in others]
    tables = [
        *permutations(SEGMENTS, 2),
        *((first, [*second, *third]) for second, third in product(*halves)),
    ]
    return [
        (fuzzy_bits, sum(1 << bit for bit in exact_bits))
        for fuzzy_bits, exact_bits in tables
    ]


def _generate_golay_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        for table_id, (fuzzy_bits, exact_mask) in enumerate(_key_tables()):
            indices = golay.nearby_indices(
                fingerprints >> fuzzy_bits.start & 2 ** len(fuzzy_bits) - 1
            )
            is_used = indices != indices[:, :1]
            is_used[:, 0] = True
            rows, columns = np.nonzero(is_used)
            key_bits = (
                fingerprints[rows] & exact_mask | indices[is_used] << fuzzy_bits.start
            )
            yield _to_key_batch(
                mix64(key_bits) + table_id, columns > 0, fingerprints[rows]
            )


def _generate_nibble_keys(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        for nibbles in combinations(range(16), MAX_DISTANCE):
            mask = sum(0xF << 4 * nibble for nibble in nibbles)
            yield _to_key_batch(
                mix64(fingerprints | mask) + mask,
                np.zeros(len(fingerprints), bool),
                fingerprints,
            )


def _to_key_batch(
    keys: np.ndarray, is_probe: np.ndarray, fingerprints: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": keys.view(np.int64),
            "is_visitor": is_probe,
            "fingerprint": fingerprints.view(np.int64),
        }
    )


def _find_similar_pairs(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each primary entry with the later entries in its bucket and yield pairs within ``max_distance``."""
    for batch in _align_batches_to_buckets(batches):
        fingerprints = batch["fingerprint"].to_numpy()
        bounds = run_bounds(batch["key"].to_numpy())
        bucket_end = np.repeat(bounds[1:], np.diff(bounds))
        primary_rows = np.flatnonzero(
            ~batch["is_visitor"].to_numpy(zero_copy_only=False)
        )
        offset = 1
        while len(
            primary_rows := primary_rows[
                primary_rows + offset < bucket_end[primary_rows]
            ]
        ):
            left = fingerprints[primary_rows]
            right = fingerprints[primary_rows + offset]
            is_similar = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            )
            if is_similar.any():
                yield left[is_similar], right[is_similar]
            offset += 1


def _align_batches_to_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no bucket is split, carrying each batch's last bucket over to the next."""
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        last_bucket_start = run_bounds(combined["key"].to_numpy())[-2]
        yield combined[:last_bucket_start]
        carryover = [combined[last_bucket_start:]]
    yield from carryover
