"""Corpus-wide sums by key, using a request/response exchange between document blocks and shards.

Each block pre-aggregates its keys into partial sums, so even a hot key costs only one entry per
block. Each shard owns a hash range, and a block's entries for one shard are shuffled as a single
row. Responses preserve request order, so they omit the keys. Most integers fit in one byte in
``small``; the rest are replaced there by an overflow marker and stored in ``large``.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quarterwatch.llm.arrays import to_binary_column, flatten_bytes, run_bounds
from quarterwatch.llm.steps import get_shuffle_partitions

REQUEST_SCHEMA = "block long, topic string, shard int, small binary, large binary, keys binary, is_text boolean"
RESPONSE_SCHEMA = "block long, topic string, shard int, small binary, large binary"

# Maps (topic, totals for each entry's key, mask selecting one owner entry per key) to one integer per entry.
ResponseFn = Callable[[str, np.ndarray, np.ndarray], np.ndarray]

_OVERFLOW_MARKER = 255


def distinct_keys(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the deduplicated hashes in shard order and the inverse index of each input hash.

    Sorting with indices packed into the low bits is much faster than an argsort. If two hashes differ
    only in those bits, one may be requested twice, which does not affect the totals.
    """
    index_bits = len(hashes).bit_length()
    order = (
        np.sort(
            hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
        )
        & 2**index_bits - 1
    ).view(np.int64)
    sorted_hashes = hashes[order]
    offsets = run_bounds(sorted_hashes)
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
    )
    return sorted_hashes[offsets[:-1]], inverse


def questions(
    block: int,
    topic: str,
    hashes: np.ndarray,
    partial_sums: np.ndarray,
    shards: int,
    words: np.ndarray | None = None,
) -> pa.Table:
    """Build a block's request rows from ascending key hashes, with one row of ``partial_sums`` per hash.

    The hashes serve as keys unless ``words``, a byte array of space-terminated keys, is given.
    """
    shard_ids = ((hashes >> 32) * shards >> 32).astype(np.int32)
    offsets = run_bounds(shard_ids)
    keys = (
        to_binary_column(hashes, offsets)
        if words is None
        else to_binary_column(words, word_bounds(words)[offsets])
    )
    num_rows = len(keys)
    return pa.table(
        {
            "block": np.full(num_rows, block, np.int64),
            "topic": pa.repeat(topic, num_rows),
            "shard": shard_ids[offsets[:-1]],
            **_pack_integers(partial_sums.ravel(), offsets * partial_sums.shape[1]),
            "keys": keys,
            "is_text": np.full(num_rows, words is not None),
        }
    )


def aggregate_and_respond(
    requests_df: DataFrame, response_fn: ResponseFn, shards: int
) -> DataFrame:
    """Aggregate each topic's partial sums across all blocks and return one response row per request row."""

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        key_bytes, offsets = flatten_bytes(requests["keys"])
        if requests["is_text"][0].as_py():
            word_offsets = word_bounds(key_bytes)
            key_ids = (
                to_binary_column(key_bytes, word_offsets)
                .dictionary_encode()
                .indices.to_numpy()
            )
            offsets = word_offsets.searchsorted(offsets)
        else:
            key_ids = np.unique(key_bytes.view(np.uint64), return_inverse=True)[1]
            offsets = offsets // 8
        partial_sums = _unpack_integers(requests).reshape(len(key_ids), -1)
        entry_ids = np.arange(len(key_ids))
        totals = np.zeros((partial_sums.shape[1], key_ids.max() + 1), np.int64)
        owners = np.empty(key_ids.max() + 1, np.int64)
        for total, column in zip(totals, partial_sums.T):
            np.add.at(total, key_ids, column)
        owners[key_ids] = entry_ids
        responses = response_fn(
            requests["topic"][0].as_py(),
            totals.take(key_ids, axis=1),
            owners[key_ids] == entry_ids,
        )
        return pa.table(
            {
                **{name: requests[name] for name in ("block", "topic", "shard")},
                **_pack_integers(responses, offsets),
            }
        )

    partitioned_df = requests_df.repartitionById(
        min(shards, max(get_shuffle_partitions(requests_df), shards // 8)), "shard"
    )
    return partitioned_df.groupBy("shard", "topic").applyInArrow(
        lambda requests: aggregate_shard(requests.sort_by("block")), RESPONSE_SCHEMA
    )


def get_topic_responses(responses: pa.Table, topic: str) -> np.ndarray:
    """Extract a single block's response values for ``topic``, one per requested key."""
    return _unpack_integers(
        responses.filter(pc.equal(responses["topic"], topic)).sort_by("shard")
    )


def word_bounds(words: np.ndarray) -> np.ndarray:
    return np.append(0, np.flatnonzero(words == ord(" ")) + 1)


def _pack_integers(values: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    small = np.minimum(values.view(np.uint64), _OVERFLOW_MARKER).astype(np.uint8)
    overflow_indices = np.flatnonzero(small == _OVERFLOW_MARKER)
    return {
        "small": to_binary_column(small, offsets),
        "large": to_binary_column(
            values[overflow_indices], overflow_indices.searchsorted(offsets)
        ),
    }


def _unpack_integers(table: pa.Table) -> np.ndarray:
    small = flatten_bytes(table["small"])[0]
    values = small.astype(np.int64)
    values[small == _OVERFLOW_MARKER] = flatten_bytes(table["large"])[0].view(np.int64)
    return values
