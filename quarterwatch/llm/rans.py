"""A static range asymmetric numeral system (rANS) coder for token ids.

Ids are encoded in independent blocks. Within a block they are interleaved across ``LANES`` coder states,
which share one stream of 32-bit words. A block's checkpoint holds its initial decoder states and its
offset in the word stream; with the frequency table it is all that is needed to decode that block.
Its checksum is the CRC-32 of its ids. Encoding and decoding are vectorized across blocks.
"""

import zlib
from dataclasses import dataclass

import numpy as np

from quarterwatch.llm.arrays import lengths_to_offsets

LANES = 32
BLOCK_TOKENS = 512 * LANES
SCALE_BITS = 20
# States stay in [2 ** 31, 2 ** 63), so renormalization reads or writes at most one word per id.
_STATE_LOWER_BOUND = 2**31
_WORD_BITS = 32


class CorruptBlockError(ValueError):
    """Raised when a decoded block fails checksum verification."""


@dataclass(frozen=True)
class Blocks:
    """Consecutive encoded blocks holding ``token_count`` ids in total. Only the last may be partial."""

    token_count: int
    states: np.ndarray
    word_starts: np.ndarray
    checksums: np.ndarray
    words: np.ndarray

    def part(self, start: int, end: int) -> "Blocks":
        """Return the blocks in ``[start, end)`` as an independently decodable slice."""
        count = min(self.token_count, end * BLOCK_TOKENS) - start * BLOCK_TOKENS
        return Blocks(
            count,
            self.states[start:end],
            self.word_starts[start:end],
            self.checksums[start:end],
            self.words,
        )


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to ``2 ** SCALE_BITS``, giving each observed id at least 1."""
    is_seen = counts > 0
    remaining_slots = 2**SCALE_BITS - is_seen.sum()
    if remaining_slots < 0:
        raise ValueError(f"More than {2**SCALE_BITS} different ids cannot be coded")
    cumulative = np.cumsum(counts)
    return is_seen + np.diff(
        np.rint(cumulative / max(cumulative[-1], 1) * remaining_slots).astype(np.int64),
        prepend=0,
    )


class RansCoder:
    """Encodes and decodes with one table of scaled frequencies, indexed by id."""

    def __init__(self, frequencies: np.ndarray):
        # An extra id pads the last block. Its frequency spans the whole range, so encoding it is a no-op.
        self._filler = len(frequencies)
        self._frequency = np.append(frequencies, 2**SCALE_BITS).astype(np.uint64)
        self._first_slot = np.append(lengths_to_offsets(frequencies)[:-1], 0).astype(
            np.uint64
        )
        self._id_at_slot = np.repeat(
            np.arange(self._filler, dtype=np.min_scalar_type(self._filler)), frequencies
        )

    def encode(self, ids: np.ndarray) -> Blocks:
        """Encode one or more ids, all of which must have a nonzero frequency."""
        padded = np.pad(
            ids.astype("<u4"),
            (0, -len(ids) % BLOCK_TOKENS),
            constant_values=self._filler,
        )
        block_tokens = padded.reshape(-1, BLOCK_TOKENS // LANES, LANES)
        states = np.full((len(block_tokens), LANES), _STATE_LOWER_BOUND, np.uint64)
        words = np.empty(block_tokens.shape, "<u4")
        is_emitted = np.zeros(block_tokens.shape, bool)
        for step in reversed(range(_step_count(len(ids)))):
            symbols = block_tokens[:, step].astype(np.intp)
            frequency = self._frequency.take(symbols)
            is_emitted[:, step] = overflows = states >= frequency << 63 - SCALE_BITS
            words[:, step] = states
            states >>= overflows * np.uint64(_WORD_BITS)
            quotient = states // frequency
            states += (
                (quotient << SCALE_BITS)
                - quotient * frequency
                + self._first_slot.take(symbols)
            )
        word_starts = lengths_to_offsets(is_emitted.sum(axis=(1, 2)))[:-1]
        return Blocks(
            len(ids),
            states,
            word_starts,
            _checksums(padded[: len(ids)]),
            words[is_emitted],
        )

    def decode(self, blocks: Blocks) -> np.ndarray:
        """Decode blocks to little-endian unsigned 32-bit ids and verify their checksums."""
        states = blocks.states.copy()
        last_read = blocks.word_starts[:, None] - 1
        words = np.append(blocks.words, np.uint32(0))
        block_tokens = np.empty((len(states), BLOCK_TOKENS // LANES, LANES), "<u4")
        for step in range(_step_count(blocks.token_count)):
            slots = states & 2**SCALE_BITS - 1
            block_tokens[:, step] = symbols = self._id_at_slot.take(
                slots.view(np.int64)
            ).astype(np.intp)
            states = (
                self._frequency.take(symbols) * (states >> SCALE_BITS)
                + slots
                - self._first_slot.take(symbols)
            )
            underflows = states < _STATE_LOWER_BOUND
            word_offsets = last_read + underflows.cumsum(axis=1)
            states = (
                states << underflows * np.uint64(_WORD_BITS)
                | words.take(word_offsets, mode="clip") * underflows
            )
            last_read = word_offsets[:, -1:]
        ids = block_tokens.ravel()[: blocks.token_count]
        if len(corrupt_blocks := np.flatnonzero(_checksums(ids) != blocks.checksums)):
            raise CorruptBlockError(
                f"The checksum of block {corrupt_blocks[0]} does not match its ids"
            )
        return ids


def _step_count(token_count: int) -> int:
    return -(-min(token_count, BLOCK_TOKENS) // LANES)


def _checksums(ids: np.ndarray) -> np.ndarray:
    return np.array(
        [
            zlib.crc32(ids[start : start + BLOCK_TOKENS])
            for start in range(0, len(ids), BLOCK_TOKENS)
        ]
    )
