"""Front coding and loser-tree merging of sorted byte-string runs with longest common prefix (LCP) arrays.

The merge follows Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017). Every
tree node stores the LCP length between its loser and the string that beat it. Of two strings, the one
with the longer LCP with the last output sorts first, so most comparisons read no bytes at all,
and the rest start reading where the known prefix ends.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from quarterwatch.llm.arrays import lengths_to_offsets, unaligned_words

# A string's source location and destination bucket.
ORIGIN_DTYPE = np.dtype([("doc_id", "<i8"), ("position", "<i4"), ("bucket", "<i4")])
MAX_WIDTH = 255

_EXHAUSTED = -1
_STRINGS_PER_LANE = 128
_SAMPLES_PER_LANE = 16


@dataclass(frozen=True)
class SortedRun:
    """Ascending ``strings`` (rows of a byte matrix), each one's LCP with its predecessor (``shared``), and origins."""

    strings: np.ndarray
    shared: np.ndarray
    origins: np.ndarray


def sort_run(strings: np.ndarray, origins: np.ndarray) -> SortedRun:
    order = np.argsort(_to_sort_keys(strings))
    strings = strings[order]
    return SortedRun(
        strings,
        np.append(0, _common_prefix_lengths(strings[:-1], strings[1:]))[: len(order)],
        origins[order],
    )


def select(run: SortedRun, indices: np.ndarray) -> SortedRun:
    """Select the rows at ascending ``indices``. The LCP of two rows is the minimum adjacent LCP between them."""
    lcps = np.minimum.reduceat(
        run.shared[: indices[-1] + 1], np.append(0, indices[:-1] + 1)
    )
    return SortedRun(run.strings[indices], lcps, run.origins[indices])


def front_code(run: SortedRun) -> bytes:
    """Serialize and compress the run, omitting the prefix each string shares with its predecessor."""
    tails = run.strings[_is_own(run.shared, run.strings.shape[1])]
    origin_planes = run.origins.view(np.uint8).reshape(-1, ORIGIN_DTYPE.itemsize).T
    payload = (
        run.shared.astype(np.uint8).tobytes()
        + origin_planes.tobytes()
        + tails.tobytes()
    )
    return np.array([len(run.shared), len(payload)], "<i8").tobytes() + pa.compress(
        payload, "zstd", asbytes=True
    )


def merge_front_coded(encoded_runs: Sequence[bytes], width: int) -> SortedRun:
    """Decode front-coded runs and merge them into a single sorted run."""
    lcps, origins, tails = zip(*map(_unpack, encoded_runs))
    bounds = lengths_to_offsets(np.array([len(run_lcps) for run_lcps in lcps]))
    lcps, origins = np.concatenate(lcps).astype(np.int64), np.concatenate(origins)
    # Padding rows let a comparison read past the last string.
    strings = np.zeros((len(lcps) + 16, width), np.uint8)
    for start, end, tail in zip(bounds, bounds[1:], tails):
        strings[start:end][_is_own(lcps[start:end], width)] = tail
    del tails
    _restore_prefixes(strings, lcps)
    order, lcps = LoserTrees(strings, lcps, bounds).merge()
    return SortedRun(strings[order], lcps, origins[order])


class LoserTrees:
    """Merges the runs delimited by ``bounds``. The last run must be followed by padding rows.

    Sampled splitters range-partition the strings into many lanes. Each lane has its own tree over its
    slice of every run, and comparisons are vectorized across all trees.
    """

    def __init__(self, strings: np.ndarray, shared: np.ndarray, bounds: np.ndarray):
        self._strings = strings
        self._width = strings.shape[1]
        self._bytes = strings.ravel()
        self._words, self._rests = unaligned_words(self._bytes), sliding_window_view(
            self._bytes, self._width
        )
        self._leaves = 1 << (len(bounds) - 2).bit_length()
        self._leaf_of = np.repeat(
            self._leaves + np.arange(len(bounds) - 1), np.diff(bounds)
        )
        self._cuts = self._cut_into_lanes(bounds)
        # Each string's LCP with its successor in the same run and lane, or _EXHAUSTED if it has none.
        self._known_after = np.append(shared, 0)
        self._known_after[self._cuts] = _EXHAUSTED
        self._known_after = self._known_after[1:]

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices in sorted order and the LCP array of the merged output."""
        lane_offsets = lengths_to_offsets(np.diff(self._cuts, axis=0).sum(axis=1))
        order = np.empty(lane_offsets[-1], np.int64)
        merged_lcps = np.empty(lane_offsets[-1], np.int64)
        winner, lcp, losers, loser_lcps = self._first_tournament()
        cursor, end, tree_base = (
            lane_offsets[:-1],
            lane_offsets[1:],
            np.arange(len(winner)) * self._leaves,
        )
        while (is_active := cursor < end).any():
            winner, lcp, cursor, end, tree_base = (
                values[is_active] for values in (winner, lcp, cursor, end, tree_base)
            )
            order[cursor], merged_lcps[cursor] = winner, lcp
            cursor = cursor + 1
            node, lcp, winner = (
                self._leaf_of[winner],
                self._known_after[winner],
                winner + 1,
            )
            for _ in range(self._leaves.bit_length() - 1):
                node >>= 1
                index = tree_base + node
                winner, lcp, losers[index], loser_lcps[index] = self._play(
                    winner, lcp, losers[index], loser_lcps[index]
                )
        boundaries = lane_offsets[(lane_offsets > 0) & (lane_offsets < len(order))]
        merged_lcps[boundaries] = _common_prefix_lengths(
            self._strings[order[boundaries - 1]], self._strings[order[boundaries]]
        )
        return order, merged_lcps

    def _cut_into_lanes(self, bounds: np.ndarray) -> np.ndarray:
        """Return start offsets indexed by lane and leaf, with a final row holding each run's end offset."""
        keys = _to_sort_keys(self._strings[: bounds[-1]])
        stride = max(_STRINGS_PER_LANE, self._leaves) // _SAMPLES_PER_LANE
        splitters = np.sort(keys[::stride])[_SAMPLES_PER_LANE::_SAMPLES_PER_LANE]
        offsets = np.full((len(splitters) + 2, self._leaves), bounds[-1])
        for leaf, (start, end) in enumerate(zip(bounds, bounds[1:])):
            offsets[:, leaf] = np.concatenate(
                [[start], start + np.searchsorted(keys[start:end], splitters), [end]]
            )
        return offsets

    def _first_tournament(
        self,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Build the initial trees and return each lane's winner and each node's loser, with their LCPs."""
        heads = self._cuts[:-1]
        winners = heads.ravel()
        lcps = np.where(heads < self._cuts[1:], 0, _EXHAUSTED).ravel()
        losers = np.zeros_like(heads)
        loser_lcps = np.zeros_like(heads)
        node_count = self._leaves
        while node_count := node_count // 2:
            winners, lcps, level_losers, level_lcps = self._play(
                winners[::2], lcps[::2], winners[1::2], lcps[1::2]
            )
            losers[:, node_count : 2 * node_count] = level_losers.reshape(
                -1, node_count
            )
            loser_lcps[:, node_count : 2 * node_count] = level_lcps.reshape(
                -1, node_count
            )
        return winners, lcps, losers.ravel(), loser_lcps.ravel()

    def _play(
        self,
        left: np.ndarray,
        left_lcp: np.ndarray,
        right: np.ndarray,
        right_lcp: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the winners, their LCPs with the last output, the losers, and their LCPs with the winners."""
        left_wins = left_lcp > right_lcp
        pair_lcp = np.minimum(left_lcp, right_lcp)
        tied = np.flatnonzero(
            (left_lcp == right_lcp)
            & (pair_lcp != _EXHAUSTED)
            & (pair_lcp < self._width)
        )
        left_wins[tied], pair_lcp[tied] = self.compare_from(
            left[tied], right[tied], pair_lcp[tied]
        )
        winner = np.where(left_wins, left, right)
        return winner, np.maximum(left_lcp, right_lcp), left + right - winner, pair_lcp

    def compare_from(
        self, left: np.ndarray, right: np.ndarray, known_lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each left row may sort first and each pair's LCP, skipping the first ``known_lcp`` bytes."""
        left = left * self._width + known_lcp
        right = right * self._width + known_lcp
        diff_bits = self._words[left] ^ self._words[right]
        extra_lcp = np.bitwise_count(~diff_bits & diff_bits - 1).astype(np.int64) >> 3
        if len(tied := np.flatnonzero(diff_bits == 0)):
            extra_lcp[tied] += _common_prefix_lengths(
                self._rests[left[tied] + 8], self._rests[right[tied] + 8]
            )
        return self._bytes[left + extra_lcp] <= self._bytes[
            right + extra_lcp
        ], np.minimum(known_lcp + extra_lcp, self._width)


def _unpack(encoded: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    count, size = np.frombuffer(encoded, "<i8", 2)
    payload = np.frombuffer(
        pa.decompress(memoryview(encoded)[16:], size, "zstd", asbytes=True), np.uint8
    )
    lcps, origin_planes, tails = np.split(
        payload, [count, count * (1 + ORIGIN_DTYPE.itemsize)]
    )
    return (
        lcps.copy(),
        origin_planes.reshape(-1, count).T.copy().view(ORIGIN_DTYPE).ravel(),
        tails,
    )


def _restore_prefixes(strings: np.ndarray, shared: np.ndarray) -> None:
    """Restore omitted prefix bytes in place, copying each from the nearest preceding string that stores it."""
    rows = np.arange(len(shared))
    for column in range(shared.max()):
        rows = rows[shared[rows] > column]
        source_rows = np.maximum.accumulate(
            np.where(shared[rows - 1] <= column, rows - 1, 0)
        )
        strings[rows, column] = strings[source_rows, column]


def _is_own(shared: np.ndarray, width: int) -> np.ndarray:
    return np.arange(width, dtype=np.uint8) >= shared.astype(np.uint8)[:, None]


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    differs = np.ones((len(left), left.shape[1] + 1), bool)
    np.not_equal(left, right, out=differs[:, :-1])
    return differs.argmax(axis=1)


def _to_sort_keys(strings: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel()
