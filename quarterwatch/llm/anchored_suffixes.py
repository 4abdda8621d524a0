"""A sparse suffix array for finding all duplicate fixed-length windows.

A window's anchor is its minimizer: the lowest-hashing substring one third of the window's length.
It depends only on the window's bytes, so identical windows have the same anchor at the same offset.
Adjacent windows usually share an anchor and are represented by one suffix starting there, encoded as

    suffix up to the end of the last window | suffix length | reversed left context back to the
    start of the first window | left context length

Two windows are equal if and only if their suffixes and left contexts both have long enough common prefixes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from quarterwatch.llm.arrays import flatten_bytes, concat_ranges, run_bounds, mix64
from quarterwatch.llm.sorted_runs import (
    MAX_WIDTH,
    ORIGIN_DTYPE,
    SortedRun,
    select,
    sort_run,
)

SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")])

# Scan text in chunks small enough for an offset within a chunk to fit in 16 bits.
_CHUNK_BYTES = 2**16
_HASH_COEFFICIENTS = mix64(np.arange(1, 257, dtype=np.uint64))


@dataclass(frozen=True)
class AnchorLayout:
    """Byte layout and hash bucket count of the encoded suffixes for windows of ``window`` bytes."""

    window: int
    buckets: int = 1

    def __post_init__(self):
        if self.window < 3 or self.width > MAX_WIDTH:
            raise ValueError("The window must be from 3 to 151 bytes long")

    @property
    def anchor(self) -> int:
        return self.window // 3

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor from the start of its window."""
        return self.window - self.anchor

    @property
    def width(self) -> int:
        return self.window + 1 + self.reach + 1


def generate_anchored_suffixes(
    batches: Iterable[pa.RecordBatch], layout: AnchorLayout, hot_hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield encoded suffixes and origins per chunk of ``doc_id``/``text`` batches, covering each window once.

    Suffixes are bucketed by anchor hash. To limit skew, anchors in ``hot_hashes`` (which must be sorted)
    instead produce one suffix per window, bucketed by the hash of the whole window.
    """
    for batch in batches:
        (data, offsets), doc_ids = (
            flatten_bytes(batch["text"]),
            batch["doc_id"].to_numpy(),
        )
        for chunk_start in range(
            0, len(data) - layout.window + 1, _CHUNK_BYTES - layout.window + 1
        ):
            chunk = data[chunk_start : chunk_start + _CHUNK_BYTES]
            low, high = np.searchsorted(
                offsets, [chunk_start, chunk_start + len(chunk)], "right"
            )
            anchors, first_starts, last_starts = _group_windows_by_anchor(
                chunk, offsets[low:high] - chunk_start, layout
            )
            suffixes = _strings(chunk, anchors, first_starts, last_starts, layout)
            hashes = prefix_hashes(suffixes, layout.anchor)
            if (
                len(hot_hashes)
                and (
                    is_hot := hot_hashes.take(
                        hot_hashes.searchsorted(hashes), mode="clip"
                    )
                    == hashes
                ).any()
            ):
                hot_starts = concat_ranges(
                    first_starts[is_hot], (last_starts - first_starts + 1)[is_hot]
                )
                hot_suffixes = _strings(
                    chunk, hot_starts, hot_starts, hot_starts, layout
                )
                anchors = np.concatenate([anchors[~is_hot], hot_starts])
                suffixes = np.concatenate([suffixes[~is_hot], hot_suffixes])
                hashes = np.concatenate(
                    [hashes[~is_hot], prefix_hashes(hot_suffixes, layout.window)]
                )
            rows = np.searchsorted(offsets, chunk_start + anchors, "right") - 1
            yield suffixes, _to_structured_array(
                ORIGIN_DTYPE,
                doc_ids[rows],
                chunk_start + anchors - offsets[rows],
                hashes % layout.buckets,
            )


def prefix_hashes(strings: np.ndarray, length: int) -> np.ndarray:
    return mix64(strings[:, :length] @ _HASH_COEFFICIENTS[:length])


def deduplicate_run(
    run: SortedRun, layout: AnchorLayout
) -> tuple[SortedRun, np.ndarray]:
    """Return the run with only the first occurrence of each suffix, and the spans covered by the duplicates."""
    is_group_start = run.shared < layout.width
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    doc_ids = run.origins["doc_id"]
    in_first_document = doc_ids == np.minimum.reduceat(doc_ids, group_starts)[group_ids]
    positions = np.where(
        in_first_document, run.origins["position"], np.iinfo(np.int32).max
    )
    is_duplicate = positions != np.minimum.reduceat(positions, group_starts)[group_ids]
    spans = _build_spans(
        run.origins[is_duplicate],
        run.strings[is_duplicate, -1],
        run.strings[is_duplicate, layout.window],
    )
    return select(run, np.flatnonzero(~is_duplicate)), spans


def find_duplicate_windows(run: SortedRun, layout: AnchorLayout) -> np.ndarray:
    """Return the spans of windows that duplicate an earlier one, using the run's longest common prefix (LCP) array."""
    shares_previous_anchor = run.shared >= layout.anchor
    if not shares_previous_anchor.any():
        return np.empty(0, SPAN_DTYPE)
    run = select(
        run,
        np.flatnonzero(shares_previous_anchor | np.roll(shares_previous_anchor, -1)),
    )
    num_suffixes = len(run.shared)
    right_lengths = run.strings[:, layout.window].astype(int)
    left_lengths = run.strings[:, -1].astype(int)
    left_run = sort_run(run.strings[:, layout.window + 1 : -1], np.arange(num_suffixes))
    left_ranks = np.argsort(left_run.origins)
    corpus_order = np.lexsort((run.origins["position"], run.origins["doc_id"]))

    max_left = np.zeros(num_suffixes, int)
    max_right = np.zeros(num_suffixes, int)
    for left in range(layout.reach + 1):
        right = layout.window - left
        rows = corpus_order[
            ((left_lengths >= left) & (right_lengths >= right))[corpus_order]
        ]
        window_ids = (
            np.cumsum(run.shared < right)[rows] * num_suffixes
            + np.cumsum(left_run.shared < left)[left_ranks[rows]]
        )
        duplicate_rows = np.delete(rows, np.unique(window_ids, return_index=True)[1])
        max_left[duplicate_rows], max_right[duplicate_rows] = left, np.maximum(
            max_right[duplicate_rows], right
        )
    # Every window of a suffix contains its anchor, so the duplicate windows form one contiguous span.
    is_duplicate = max_right > 0
    return _build_spans(
        run.origins[is_duplicate], max_left[is_duplicate], max_right[is_duplicate]
    )


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document and return them in ascending order."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans["start"], spans["doc_id"]))]
    spans_per_doc = np.diff(run_bounds(spans["doc_id"]))
    doc_offsets = np.repeat(np.arange(len(spans_per_doc)) << 32, spans_per_doc)
    running_max_end = np.maximum.accumulate(doc_offsets + spans["end"])
    group_starts = np.flatnonzero(
        np.append(True, (doc_offsets + spans["start"])[1:] > running_max_end[:-1])
    )
    return _to_structured_array(
        SPAN_DTYPE,
        spans["doc_id"][group_starts],
        spans["start"][group_starts],
        np.maximum.reduceat(spans["end"], group_starts),
    )


def _group_windows_by_anchor(
    chunk: np.ndarray, doc_ends: np.ndarray, layout: AnchorLayout
) -> tuple[np.ndarray, ...]:
    """Return each anchor with its first and last window start, skipping windows that cross a document boundary."""
    hashes = _HASH_COEFFICIENTS.astype(np.uint32).take(chunk)
    width = 1
    while step := min(width, layout.anchor - width):
        hashes = (
            hashes[:-step] * np.uint32(_HASH_COEFFICIENTS[width] >> 32 | 1)
            + hashes[step:]
        )
        width += step
    # Pack the offset into the low bits so that each window's minimum also locates its anchor.
    window_min = hashes & 0xFFFF0000 | np.arange(len(hashes), dtype=np.uint32)
    width = 1
    while step := min(width, layout.reach + 1 - width):
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width += step

    anchors = (window_min & 0xFFFF).view(np.int32)
    cross_doc_starts = (
        np.unique(doc_ends)[:, None] - np.arange(1, layout.window)
    ).ravel()
    anchors[
        cross_doc_starts[(cross_doc_starts >= 0) & (cross_doc_starts < len(anchors))]
    ] = -1
    offsets = run_bounds(anchors)
    is_valid = anchors[offsets[:-1]] >= 0
    first_starts = offsets[:-1][is_valid]
    return (
        anchors[first_starts].astype(np.int64),
        first_starts,
        offsets[1:][is_valid] - 1,
    )


def _strings(
    chunk: np.ndarray,
    anchors: np.ndarray,
    first_starts: np.ndarray,
    last_starts: np.ndarray,
    layout: AnchorLayout,
) -> np.ndarray:
    right_lengths = last_starts + layout.window - anchors
    left_lengths = anchors - first_starts
    suffixes = _extract_padded_substrings(chunk, anchors, right_lengths, layout.window)
    left_contexts = _extract_padded_substrings(
        chunk[::-1], len(chunk) - anchors, left_lengths, layout.reach
    )
    return np.column_stack(
        [
            suffixes,
            right_lengths.astype(np.uint8),
            left_contexts,
            left_lengths.astype(np.uint8),
        ]
    )


def _extract_padded_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return one row per substring, zero-padded to ``width``."""
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    return rows * np.tri(width + 1, width, -1, np.uint8)[lengths]


def _build_spans(
    origins: np.ndarray, left_lengths: np.ndarray, right_lengths: np.ndarray
) -> np.ndarray:
    return _to_structured_array(
        SPAN_DTYPE,
        origins["doc_id"],
        origins["position"] - left_lengths,
        origins["position"] + right_lengths,
    )


def _to_structured_array(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns):
        records[name] = column
    return records
