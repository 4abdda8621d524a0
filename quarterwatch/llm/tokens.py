"""Tokenization with a per-task cache, so each distinct word is encoded only once.

Byte-level BPE tokens never cross the end of a word. Texts are therefore split into segments at word
ends, only uncached segments are sent to the tokenizer, and the ids are reassembled in order. The
result is identical to encoding each text in full.
"""

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quarterwatch.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    flatten_bytes,
    to_list_column,
    rebatch,
    release_freed_memory,
)

# Per-task limits: bytes of text tokenized per batch, and number of cached segments.
BATCH_BYTES = 4 * 2**20
MAX_REMEMBERED = 1_000_000
_PIECES_PER_CALL = 32
_CALLS_PER_STEP = 256


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with the job so executors do not need the file."""

    definition: str
    size: int
    is_byte_level: bool

    @classmethod
    def load(cls, file_name: str, directory: str | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        definition = Path(
            directory or os.environ["TOKENIZER_DIR"], file_name
        ).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_byte_level = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            and all(
                token["content"].split() == [token["content"]] for token in added_tokens
            )
        )
        return cls(
            definition, Tokenizer.from_str(definition).get_vocab_size(), is_byte_level
        )

    def id_type(self, end_id: int) -> np.dtype:
        """Return uint16 if every token id fits, otherwise uint32."""
        return np.dtype("<u2" if max(self.size, end_id + 1) <= 2**16 else "<u4")


def tokenize(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    end_id: int,
    batch_bytes: int | None = None,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield (doc ids, token ids, offsets) for batches of ``doc_id`` and ``text``, appending ``end_id`` to each text."""
    tokenizer = _CachingTokenizer(vocabulary, vocabulary.id_type(end_id))
    for batch in rebatch(batches, "text", batch_bytes or BATCH_BYTES):
        release_freed_memory()
        ids, offsets = (
            tokenizer.by_pieces(batch["text"])
            if vocabulary.is_byte_level
            else tokenizer.whole(batch["text"])
        )
        yield batch["doc_id"], np.insert(ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )
    del tokenizer
    release_freed_memory()


class _CachingTokenizer:
    """A tokenizer that caches the token ids of the segments it has encoded."""

    def __init__(self, vocabulary: Vocabulary, id_dtype: np.dtype):
        # Spark gives each task one core, so the library must not start a thread for every core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = id_dtype
        self._pieces = pa.array([], pa.binary())
        self._piece_ids = to_list_column(np.empty(0, id_dtype), np.zeros(1, int))

        # In a byte-level vocabulary each character represents one byte; added tokens are plain text.
        added_tokens = {
            token_id: token.content
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.array(
            [
                len(
                    added_tokens[token_id].encode()
                    if token_id in added_tokens
                    else self._tokenizer.id_to_token(token_id)
                )
                for token_id in range(vocabulary.size)
            ]
        )
        safe_punctuation = "".join(set(punctuation).difference(*added_tokens.values()))
        self._is_cut_between = np.zeros((256, 256), bool)
        self._is_cut_between[np.ix_(range(0x21, 0x7F), list(b" \n"))] = True
        self._is_cut_between[
            np.ix_(list(ascii_letters.encode()), list(safe_punctuation.encode()))
        ] = True
        # UTF-8 continuation bytes that are never the last byte of a whitespace character.
        safe_end_bytes = set(range(0x80, 0xC0)) - {
            chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
        }
        self._is_cut_between[np.ix_(sorted(safe_end_bytes), list(b" \n"))] = True

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text in full, and return the concatenated token ids and per-text offsets."""
        id_arrays = [np.empty(0, self._id_type)]
        lengths = []
        for start in range(0, len(texts), _CALLS_PER_STEP):
            batch = texts[start : start + _CALLS_PER_STEP].to_pylist()
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            id_arrays.append(np.fromiter(chain.from_iterable(ids), self._id_type))
            lengths += map(len, ids)
        return np.concatenate(id_arrays), lengths_to_offsets(np.array(lengths, int))

    def by_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the same result as ``whole`` using the segment cache. Requires a byte-level vocabulary."""
        data, offsets = flatten_bytes(texts)
        is_boundary = self._safe_cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_column(data, boundaries).dictionary_encode()
        ids = self._ids_of(segments.dictionary).take(segments.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ].astype(np.int64)

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets that are token boundaries regardless of the surrounding text."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_cut_between.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return is_boundary

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        """Look up the token ids of distinct segments, encoding and caching any misses."""
        matches = pc.index_in(self._pieces, value_set=segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._pieces) + np.arange(is_miss.sum())
        new_segments = segments.filter(is_miss)
        all_ids = pa.concat_arrays([self._piece_ids, self._encode_pieces(new_segments)])
        self._pieces = pa.concat_arrays([self._pieces, new_segments])[:MAX_REMEMBERED]
        self._piece_ids = all_ids[:MAX_REMEMBERED]
        return all_ids.take(cache_indices)

    def _encode_pieces(self, segments: pa.Array) -> pa.Array:
        """Encode adjacent segments together where safe, then split the ids per segment using token byte lengths."""
        data, offsets = flatten_bytes(segments)
        is_chunk_boundary = ~self._safe_cuts(data)[offsets]
        is_chunk_boundary[::_PIECES_PER_CALL] = is_chunk_boundary[-1] = True
        ids, _ = self.whole(
            to_binary_column(data, offsets[is_chunk_boundary]).cast(pa.string())
        )
        return to_list_column(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
