"""Language model scoring with a word-level probabilistic suffix tree.

Each node is a context (the last few words of a history), and its parent drops the oldest word. The
tree is built level by level from contexts that meet a minimum count. A context is retained if its
next-word distribution diverges from its parent's. Each token is predicted from its state, the
longest retained suffix of its history, interpolated with shorter states by absolute discounting.

The tree grows with the corpus and is never broadcast or collected. Documents are grouped into blocks
and materialized once as token ids. At each level, a block shuffles only its distinct n-grams to the
shards that aggregate them. Unigrams are keyed by exact text, longer n-grams by 64-bit hash.
"""

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)

from quarterwatch.llm import block_sums
from quarterwatch.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    to_list_column,
    list_values,
    concat_ranges,
    rebatch,
    mix64,
)
from quarterwatch.llm.corpus import text_or_empty
from quarterwatch.llm.steps import append_to_buckets, stored
from quarterwatch.session import temporary_folder, repartition_small_input, task_count

BLOCK_BYTES = 6 * 2**20
TOKENS_PER_SHARD = 500_000

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
# Divergences are summed in fixed point at this resolution, so totals do not depend on summation order.
_UNIT = 2.0**-16
_COUNTS = "counts at depth {}"
_VERDICTS = "verdicts at depth {}"
_BLOCK_SCHEMA = """block long, doc_ids array<long>, held_out array<boolean>, lengths array<long>,
    tokens binary, words binary"""
_SCORE_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double, mean_depth double"""


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Depth, pruning and smoothing parameters for the suffix tree.

    A context is retained if it has at least ``min_count`` training occurrences and diverges from its
    parent by at least ``min_divergence`` nats. The Kullback-Leibler divergence uses leave-one-out
    estimates, so a word seen only once after a context contributes nothing.
    """

    max_depth: int = 3
    min_count: int = 8
    min_divergence: float = 0.1
    discount: float = 0.9
    pseudo_count: float = 0.1


def score_with_suffix_tree(
    docs: DataFrame,
    held_out: Column,
    config: SuffixTreeConfig = SuffixTreeConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document.

    Tokens are the ASCII-lowercased words plus an end-of-text token. The result has ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the log10
    probabilities ``base_score`` (unigram model, with ``pseudo_count`` added to every word and to
    one unknown word) and ``score`` (full tree), and the ``mean_depth`` of the states used.

    Null or empty text yields only the end token, and contexts never span documents. Duplicate rows
    and rows with a null id are counted and scored like any other. Without training rows every score
    is 0. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(True)).alias("held_out"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    spark = docs.sparkSession
    buckets = task_count(docs)
    with temporary_folder(spark) as temp_dir:
        blocks, responses = (
            _materialize_blocks(
                repartition_small_input(texts), block_bytes, temp_dir, buckets
            ),
            None,
        )
        doc_lengths = blocks.select(inline(arrays_zip("lengths", "held_out")))
        total_tokens, train_tokens = doc_lengths.selectExpr(
            "sum(lengths)", "sum(IF(held_out, 0, lengths))"
        ).first()
        shards = max(
            spark.sparkContext.defaultParallelism,
            math.ceil((total_tokens or 0) / TOKENS_PER_SHARD),
        )

        def map_blocks(
            func: Callable[[_TokenBlock], pa.Table], schema: str
        ) -> DataFrame:
            """Apply ``func`` to each block. Blocks and responses are co-bucketed, so the cogroup needs no shuffle."""

            def apply_to_block(
                row: pa.Table, block_responses: pa.Table | None
            ) -> pa.Table:
                return func(_TokenBlock(row, block_responses, config, train_tokens))

            if responses is None:
                return blocks.groupBy("block").applyInArrow(
                    lambda row: apply_to_block(row, None), schema
                )
            return (
                blocks.groupBy("block")
                .cogroup(responses.groupBy("block"))
                .applyInArrow(apply_to_block, schema)
            )

        for depth in range(config.max_depth + 2):
            requests = map_blocks(
                partial(_TokenBlock.questions, depth=depth, shards=shards),
                block_sums.REQUEST_SCHEMA,
            )
            new_responses = block_sums.aggregate_and_respond(
                requests, partial(_compute_response, config), shards
            )
            responses = append_to_buckets(
                new_responses, f"{temp_dir}/answers", "block", buckets
            )
        owned_word_counts = responses.filter(
            col("topic") == _COUNTS.format(0)
        ).mapInArrow(_count_owned_words, "words long")
        vocab_size = owned_word_counts.agg(F.sum("words")).first()[0]
        return stored(map_blocks(lambda block: block.scores(vocab_size), _SCORE_SCHEMA))


def _compute_response(
    config: SuffixTreeConfig, topic: str, totals: np.ndarray, is_owner: np.ndarray
) -> np.ndarray:
    """Return ``2 * count + owner flag`` per n-gram, or the number of distinct next words per context (0 if pruned)."""
    if topic.startswith(_COUNTS.format("")):
        return totals[0] << 1 | is_owner & (totals[0] > 0)
    count, num_next_words, divergence = totals
    return np.where(
        divergence * _UNIT >= config.min_divergence * count, num_next_words, 0
    )


@dataclass(frozen=True)
class _ContextLevel:
    """The positions (``places``) of a block's tokens that follow a frequent context at one depth.

    For each position, holds the context's hash and count, the hash of the n-gram ending at that
    token, and the index of the same position in the parent level.
    """

    places: np.ndarray
    contexts: np.ndarray | None
    context_counts: np.ndarray
    sequences: np.ndarray
    in_parent: np.ndarray | None


@dataclass(frozen=True)
class _CountedLevel:
    """A level with the corpus-wide ``counts`` of its n-grams, and one index for each n-gram the block owns."""

    level: _ContextLevel
    counts: np.ndarray
    owned: np.ndarray | None

    def shares(self, indices: np.ndarray) -> np.ndarray:
        """Return the leave-one-out probability of each selected token given its context."""
        return (self.counts[indices] - 1) / (self.level.context_counts[indices] - 1)


class _TokenBlock:
    """A block's tokens and the shard responses received so far."""

    def __init__(
        self,
        row: pa.Table,
        responses: pa.Table | None,
        config: SuffixTreeConfig,
        train_tokens: int,
    ):
        self._row = row
        self._answers = responses
        self._settings = config
        self._train_tokens = train_tokens
        self._lengths = list_values(row["lengths"])
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        self._is_training = np.repeat(~list_values(row["held_out"]), self._lengths)
        self._tokens = (
            np.stack(flatten_bytes(row["tokens"])[0].reshape(4, -1), axis=1)
            .view("<i4")
            .ravel()
        )
        self._words = flatten_bytes(row["words"])[0]
        self._word_hashes = _word_hashes(self._words)
        self._has_next = np.ones(len(self._tokens), bool)
        self._has_next[self._starts - 1] = False

    def questions(self, depth: int, shards: int) -> pa.Table:
        """Build requests for the n-gram counts at ``depth`` and the context pruning decisions at ``depth - 1``."""
        build_requests = partial(
            block_sums.questions, self._row["block"][0].as_py(), shards=shards
        )
        requests = []
        if not depth:
            local_counts = np.bincount(
                self._tokens[self._is_training], minlength=len(self._word_hashes)
            )
            return build_requests(
                _COUNTS.format(0),
                self._word_hashes,
                local_counts[:, None],
                words=self._words,
            )
        *parent, counted = deque(self._counted_levels(depth - 1), maxlen=2)
        if depth > 1:
            requests.append(
                build_requests(
                    _VERDICTS.format(depth - 1), *_evidence(counted, *parent)
                )
            )
        if depth <= self._settings.max_depth:
            level = self._level_below(counted)
            keys, key_indices = block_sums.distinct_keys(level.sequences)
            local_counts = np.bincount(
                key_indices[self._is_training[level.places]], minlength=len(keys)
            )
            requests.append(
                build_requests(_COUNTS.format(depth), keys, local_counts[:, None])
            )
        return pa.concat_tables(requests)

    def scores(self, vocab_size: int) -> pa.Table:
        config = self._settings
        levels = self._counted_levels(self._settings.max_depth)
        counts = next(levels).counts
        probs = (counts + config.pseudo_count) / (
            self._train_tokens + config.pseudo_count * (vocab_size + 1)
        )
        base_scores = np.add.reduceat(np.log10(probs), self._starts)
        depths = np.zeros(len(probs), np.int8)
        for depth, counted in enumerate(levels, start=1):
            level = counted.level
            responses = block_sums.get_topic_responses(
                self._answers, _VERDICTS.format(depth)
            )
            num_next_words = responses.take(block_sums.distinct_keys(level.contexts)[1])
            retained = np.flatnonzero(num_next_words)
            positions = level.places[retained]
            discounted_counts = np.maximum(
                counted.counts[retained] - config.discount, 0
            )
            backoff_mass = config.discount * num_next_words[retained] * probs[positions]
            probs[positions], depths[positions] = (
                discounted_counts + backoff_mass
            ) / level.context_counts[retained], depth
        return pa.table(
            {
                "doc_id": pc.list_flatten(self._row["doc_ids"]),
                "held_out": pc.list_flatten(self._row["held_out"]),
                "n_tokens": self._lengths,
                "n_known": np.add.reduceat(counts > 0, self._starts, dtype=np.int64),
                "train_tokens": np.full(
                    len(self._starts), self._train_tokens, np.int64
                ),
                "base_score": base_scores,
                "score": np.add.reduceat(np.log10(probs), self._starts),
                "mean_depth": np.add.reduceat(depths, self._starts, dtype=np.int64)
                / self._lengths,
            }
        )

    def _counted_levels(self, max_depth: int) -> Iterator[_CountedLevel]:
        """Yield each level with its counts, from the root through ``max_depth``."""
        num_tokens = len(self._tokens)
        hashes = self._word_hashes.take(self._tokens)
        context_counts = np.broadcast_to(self._train_tokens, num_tokens)
        counts = block_sums.get_topic_responses(self._answers, _COUNTS.format(0)) >> 1
        counted = _CountedLevel(
            _ContextLevel(np.arange(num_tokens), None, context_counts, hashes, None),
            counts.take(self._tokens),
            None,
        )
        yield counted
        for depth in range(1, max_depth + 1):
            level = self._level_below(counted)
            responses = block_sums.get_topic_responses(
                self._answers, _COUNTS.format(depth)
            )
            key_indices = block_sums.distinct_keys(level.sequences)[1]
            level_indices = np.empty(len(responses), np.int32)
            level_indices[key_indices] = np.arange(len(key_indices), dtype=np.int32)
            counted = _CountedLevel(
                level,
                (responses >> 1).take(key_indices),
                level_indices[responses & 1 == 1],
            )
            yield counted

    def _level_below(self, above: _CountedLevel) -> _ContextLevel:
        """Build the child level: each frequent n-gram is the context of the next token, which is also in ``above``."""
        frequent = np.flatnonzero(
            (above.counts >= self._settings.min_count)
            & self._has_next[above.level.places]
        )
        positions = above.level.places[frequent] + 1
        contexts = above.level.sequences[frequent]
        ngram_hashes = mix64(contexts) + self._word_hashes.take(self._tokens[positions])
        return _ContextLevel(
            positions, contexts, above.counts[frequent], ngram_hashes, frequent + 1
        )


def _evidence(
    counted: _CountedLevel, parent: _CountedLevel
) -> tuple[np.ndarray, np.ndarray]:
    """Return context keys with their occurrences, distinct next words and divergence, summed over owned n-grams."""
    keys, key_indices = block_sums.distinct_keys(counted.level.contexts)
    owned = counted.owned
    repeated = owned[counted.counts[owned] > 1]
    ratios = counted.shares(repeated) / parent.shares(counted.level.in_parent[repeated])
    divergence_terms = counted.counts[repeated] * np.log(ratios)
    partial_sums = np.empty((len(keys), 3), np.int64)
    partial_sums[:, 0] = np.bincount(
        key_indices[owned], counted.counts[owned], len(keys)
    )
    partial_sums[:, 1] = np.bincount(key_indices[owned], minlength=len(keys))
    partial_sums[:, 2] = np.bincount(
        key_indices[repeated], np.rint(divergence_terms / _UNIT), len(keys)
    )
    return keys, partial_sums


def _count_owned_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {
                "words": [
                    (block_sums.get_topic_responses(batch, _COUNTS.format(0)) & 1).sum()
                ]
            }
        )


def _materialize_blocks(
    texts: DataFrame, block_bytes: int, under: str, buckets: int
) -> DataFrame:
    """Bucket the blocks so they are not reshuffled. Materialize them first, as a retry could change their boundaries."""
    with temporary_folder(texts.sparkSession) as temp_dir:
        blocks = texts.mapInArrow(
            lambda batches: _tokenize_blocks(batches, block_bytes), _BLOCK_SCHEMA
        )
        return append_to_buckets(
            stored(blocks, temp_dir), f"{under}/blocks", "block", buckets
        )


def _tokenize_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one dictionary-encoded row per block: ``words`` is sorted by hash, and ``tokens`` indexes into it."""
    for block_index, batch in enumerate(rebatch(batches, "text", block_bytes)):
        split = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
        is_word = pc.binary_length(split.flatten()).to_numpy() > 0
        offsets = lengths_to_offsets(is_word)[split.offsets.to_numpy()]
        encoded = split.flatten().filter(is_word).dictionary_encode()
        distinct_words = pa.concat_arrays(
            [encoded.dictionary.cast(pa.string()), pa.array([_END_TOKEN])]
        )
        words = pc.binary_join_element_wise(distinct_words, "", " ")
        order = np.argsort(_word_hashes(flatten_bytes(words)[0]))
        tokens = (
            np.argsort(order)
            .astype("<i4")
            .take(np.insert(encoded.indices.to_numpy(), offsets[1:], len(words) - 1))
        )
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId() << 32 | block_index],
                "doc_ids": to_list_column(batch["doc_id"]),
                "held_out": to_list_column(batch["held_out"]),
                "lengths": to_list_column(np.diff(offsets) + 1),
                # Split the ids into byte planes for better compression.
                "tokens": [tokens.view(np.uint8).reshape(-1, 4).T.tobytes()],
                "words": [flatten_bytes(words.take(order))[0].tobytes()],
            }
        )


def _word_hashes(words: np.ndarray) -> np.ndarray:
    """Hash each space-terminated word by summing the hashes of its (position, byte) pairs."""
    offsets = block_sums.word_bounds(words)
    positions = concat_ranges(
        np.ones(len(offsets) - 1, np.int64), np.diff(offsets)
    ).view(np.uint64)
    return np.add.reduceat(mix64(positions << 8 | words), offsets[:-1])
