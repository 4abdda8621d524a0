"""Split texts into passages and encode each passage as a fixed-length feature vector.

The features capture writing style: character class bigrams, word lengths, word repetition and a
hashed bag of words. No vocabulary is required.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from quarterwatch.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    mix64,
    unaligned_words,
)

PASSAGE_BYTES = 512

# ASCII character classes. Two additional classes cover the remaining ASCII characters and non-ASCII bytes.
_CHAR_CLASSES = (
    " \t\v\f\r",
    "\n",
    ascii_lowercase,
    ascii_uppercase,
    digits,
    ".,;:",
    "!?",
    "#*$%&|<>",
)
_WHITESPACE_CLASS_COUNT = 2
_CHAR_CLASS_COUNT = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES)
                if chr(byte) in chars
            ),
            len(_CHAR_CLASSES) + (byte >= 128),
        )
        for byte in range(256)
    ],
    np.uint8,
)
_WORD_LENGTH_BINS = 12
_REPEAT_DISTANCES = (1, 2, 3, 4)
_WORD_BUCKETS = 64

FEATURE_COUNT = (
    _CHAR_CLASS_COUNT**2
    + _WORD_LENGTH_BINS
    + len(_REPEAT_DISTANCES)
    + _WORD_BUCKETS
    + 1
)
_PASSAGES_PER_BATCH = 512


def encode_passages(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the source row index and feature vector of each passage, in batches of bounded size.

    Each text is split evenly into the fewest passages of at most ``PASSAGE_BYTES``. Empty text yields one passage.
    """
    data, bounds = flatten_bytes(texts)
    sizes = np.diff(bounds)
    passage_counts = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    rows = np.repeat(np.arange(len(sizes)), passage_counts)
    passage_indices = concat_ranges(np.zeros_like(passage_counts), passage_counts)
    passage_bounds = np.append(
        bounds[rows] + passage_indices * sizes[rows] // passage_counts[rows], len(data)
    )
    for start in range(0, len(rows), _PASSAGES_PER_BATCH):
        batch_bounds = passage_bounds[start : start + _PASSAGES_PER_BATCH + 1]
        yield rows[start : start + _PASSAGES_PER_BATCH], _extract_features(
            data[batch_bounds[0] : batch_bounds[-1]], np.diff(batch_bounds)
        )


def _extract_features(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the square roots of each passage's normalized byte bigram and word histograms and relative length."""
    byte_to_passage = np.repeat(np.arange(len(sizes)), sizes)
    passage_starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    char_classes = _BYTE_TO_CHAR_CLASS.take(data)
    prev_classes = np.roll(char_classes, 1)
    next_classes = np.roll(char_classes, -1)
    prev_classes[passage_starts] = next_classes[passage_starts - 1] = 0

    in_word = char_classes >= _WHITESPACE_CLASS_COUNT
    word_starts = np.flatnonzero(in_word & (prev_classes < _WHITESPACE_CLASS_COUNT))
    word_lengths = (
        np.flatnonzero(in_word & (next_classes < _WHITESPACE_CLASS_COUNT))
        + 1
        - word_starts
    )
    unused_bits = (64 - 8 * np.minimum(word_lengths, 8)).astype(np.uint64)
    hashes = mix64(unaligned_words(np.pad(data, (0, 8)))[word_starts] << unused_bits)
    word_to_passage = byte_to_passage[word_starts]
    word_counts = np.maximum(np.bincount(word_to_passage, minlength=len(sizes)), 1)[
        :, None
    ]

    def count_by_bin(
        passage_ids: np.ndarray, bins: np.ndarray | int, num_bins: int
    ) -> np.ndarray:
        return np.bincount(
            passage_ids * num_bins + bins, minlength=len(sizes) * num_bins
        ).reshape(-1, num_bins)

    def count_repeats(lag: int) -> np.ndarray:
        is_repeat = (hashes[lag:] == hashes[:-lag]) & (
            word_to_passage[lag:] == word_to_passage[:-lag]
        )
        return count_by_bin(word_to_passage[lag:][is_repeat], 0, 1)

    features = [
        count_by_bin(
            byte_to_passage,
            prev_classes * _CHAR_CLASS_COUNT + char_classes,
            _CHAR_CLASS_COUNT**2,
        )
        / np.maximum(sizes, 1)[:, None],
        count_by_bin(
            word_to_passage,
            np.minimum(word_lengths, _WORD_LENGTH_BINS) - 1,
            _WORD_LENGTH_BINS,
        )
        / word_counts,
        *(count_repeats(lag) / word_counts for lag in _REPEAT_DISTANCES),
        count_by_bin(
            word_to_passage, (hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
        )
        / word_counts,
        sizes[:, None] / PASSAGE_BYTES,
    ]
    return np.sqrt(np.hstack(features, dtype=np.float32))
