"""Exact substring deduplication with a distributed, common-prefix-aware merge sort of suffixes.

Each task sorts the anchored suffixes of a few megabytes of text into one run per bucket and front-codes
the runs for the shuffle. A bucket's runs are merged with loser trees, and the common prefixes of
adjacent entries in the merged suffix array identify duplicate windows. Matching is byte-exact; hashes
only select anchors and buckets.

A run is split at most ``fan_out`` ways. With more buckets than that, runs are merged and split again
over several levels, so that a merge holds about one run's worth of strings at any corpus size. Every step
deduplicates strings to their earliest occurrence, so a passage with millions of copies stays cheap.

Every level leaves a copy of the strings in shuffle files until its job ends. The buckets are therefore
merged in as many passes as there are levels, which keeps disk usage at about one copy at any corpus size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    octet_length,
    sort_array,
)

from quarterwatch.llm import anchored_suffixes as suffixes
from quarterwatch.llm.anchored_suffixes import SPAN_DTYPE, AnchorLayout
from quarterwatch.llm.arrays import run_bounds
from quarterwatch.llm.corpus import with_row_key, text_or_empty
from quarterwatch.llm.sorted_runs import (
    SortedRun,
    front_code,
    merge_front_coded,
    select,
    sort_run,
)
from quarterwatch.llm.steps import (
    prepare_for_python_udf,
    get_shuffle_partitions,
    stored,
)

STRINGS_PER_RUN = 200_000
FAN_OUT = 256
# Caps the broadcast at 8 MB. Hot anchors beyond this limit are merged like ordinary ones.
MAX_HOT_ANCHORS = 1_000_000

# An anchor is hot if its distinct strings fill a tenth of a run, which corresponds to this many in the sample.
_SAMPLED_STRINGS = 50
_RUN_SCHEMA = "merge int, run binary, spans binary"
_SPAN_SCHEMA = "doc_id long, start int, end int"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 100,
    run_strings: int = STRINGS_PER_RUN,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``, ``end``), and the ``kept`` bytes.

    A byte of a text's UTF-8 encoding is removed if it lies in a substring of ``min_bytes`` bytes that also
    starts earlier: in a document with a smaller id, or at a smaller offset in the same one. Spans can split
    a multi-byte character. ``run_strings`` and ``fan_out`` tune performance and do not affect the result.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Every row is a document:
    rows that share an id are ordered by the SHA-256 of their text, and null ids sort last.
    Other columns are ignored, and empty input yields no rows.
    """
    texts = with_row_key(docs.select("doc_id", "text")).select(
        "key", "doc_id", text_or_empty().cast("binary").alias("text")
    )
    duplicate_spans = _find_duplicate_spans(
        texts.selectExpr("key AS doc_id", "text"), min_bytes, run_strings, fan_out
    )
    # Merge intervals: with starts and ends sorted separately, a span ends wherever the next start exceeds an end.
    spans = (
        duplicate_spans.groupBy("doc_id")
        .agg(
            *(
                sort_array(collect_list(bound)).alias(f"{bound}s")
                for bound in ("start", "end")
            )
        )
        .selectExpr(
            "doc_id",
            "filter(starts, (start, at) -> at = 0 OR start > get(ends, at - 1)) AS start",
            "filter(ends, (end, at) -> at = size(ends) - 1 OR end < get(starts, at + 1)) AS end",
        )
        .select(col("doc_id").alias("key"), arrays_zip("start", "end").alias("spans"))
    )
    with_spans = texts.join(spans, "key", "left").withColumn(
        "spans", coalesce("spans", array())
    )
    deduped_text = arrow_udf(_remove_spans, "binary")("text", "spans")
    return with_spans.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        "spans",
        deduped_text.alias("kept"),
    )


@dataclass(frozen=True)
class _SuffixPass:
    """A pass over one of ``count`` equal shards of suffixes, with its own buckets. Identical windows share a pass."""

    layout: AnchorLayout
    number: int
    count: int

    def suffixes(
        self, batches: Iterable[pa.RecordBatch], hot_anchors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        global_layout = replace(self.layout, buckets=self.layout.buckets * self.count)
        for strings, origins in suffixes.generate_anchored_suffixes(
            batches, global_layout, hot_anchors
        ):
            pass_ids, origins["bucket"] = np.divmod(
                origins["bucket"], self.layout.buckets
            )
            yield strings[pass_ids == self.number], origins[pass_ids == self.number]


@dataclass(frozen=True)
class _MergeLevel:
    """One shuffle of the merge sort. Runs are assigned to merge groups by their range of ``span`` buckets and source.

    Each range has as many merge groups as buckets. Group ids are consecutive to balance them across tasks.
    """

    layout: AnchorLayout
    span: int

    def sort(
        self, chunks: Iterable[tuple[np.ndarray, np.ndarray]], run_strings: int
    ) -> Iterator[pa.RecordBatch]:
        """Sort a task's suffixes, ``run_strings`` at a time."""
        source_id = np.random.default_rng(TaskContext.get().partitionId()).integers(
            self.layout.buckets
        )
        for batch_index, (strings, origins) in enumerate(
            _rebatch_arrays(chunks, run_strings)
        ):
            runs = (
                sort_run(strings[indices], origins[indices])
                for indices in self._rows_by_target(origins)
            )
            yield self._rows(
                (suffixes.deduplicate_run(run, self.layout) for run in runs),
                source_id + batch_index,
            )

    def split(self, group: pa.Table) -> pa.Table:
        """Merge a group of runs from the previous level and partition the result for this level."""
        run, spans = _merge_and_deduplicate_runs(group, self.layout)
        targets = self._rows_by_target(run.origins)
        runs_with_spans = zip(
            (select(run, indices) for indices in targets),
            np.array_split(spans, len(targets)),
        )
        return pa.Table.from_batches(
            [self._rows(runs_with_spans, group["merge"][0].as_py())]
        )

    def _rows_by_target(self, origins: np.ndarray) -> list[np.ndarray]:
        targets = origins["bucket"] // self.span
        order = np.argsort(targets, kind="stable")
        return np.split(order, run_bounds(targets[order])[1:-1])

    def _rows(
        self, runs_with_spans: Iterable[tuple[SortedRun, np.ndarray]], source_id: int
    ) -> pa.RecordBatch:
        """Build a batch of front-coded runs, distributing the spans found so far evenly across its rows."""
        encoded = (
            (run.origins["bucket"][0] // self.span, front_code(run), spans)
            for run, spans in runs_with_spans
        )
        targets, runs, spans = zip(*encoded)
        span_chunks = np.array_split(
            suffixes.merge_spans(np.concatenate(spans)), len(runs)
        )
        return pa.record_batch(
            {
                "merge": (np.array(targets) * self.span + source_id % self.span).astype(
                    np.int32
                ),
                "run": pa.array(runs, pa.binary()),
                "spans": pa.array(
                    [chunk.tobytes() for chunk in span_chunks], pa.binary()
                ),
            }
        )


def _find_duplicate_spans(
    texts: DataFrame, min_bytes: int, run_strings: int, fan_out: int
) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the bytes to remove."""
    if fan_out < 2:
        raise ValueError("fan_out must be 2 or more")
    sc = texts.sparkSession.sparkContext
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    estimated_strings = text_bytes * 2 / (AnchorLayout(min_bytes).reach + 2)
    num_buckets = max(sc.defaultParallelism, math.ceil(estimated_strings / run_strings))
    num_passes = len(_bucket_spans(num_buckets, fan_out))
    layout = AnchorLayout(
        min_bytes, max(sc.defaultParallelism, math.ceil(num_buckets / num_passes))
    )
    hot_anchors = sc.broadcast(_find_hot_anchors(texts, layout, run_strings))
    passes = (_SuffixPass(layout, pass_id, num_passes) for pass_id in range(num_passes))
    span_dfs = [
        stored(
            _find_spans_in_pass(texts, suffix_pass, hot_anchors, run_strings, fan_out)
        )
        for suffix_pass in passes
    ]
    return reduce(DataFrame.union, span_dfs)


def _find_spans_in_pass(
    texts: DataFrame,
    suffix_pass: _SuffixPass,
    hot_anchors: Broadcast,
    run_strings: int,
    fan_out: int,
) -> DataFrame:
    layout = suffix_pass.layout
    first_level, *remaining_levels = (
        _MergeLevel(layout, span) for span in _bucket_spans(layout.buckets, fan_out)
    )

    def sort_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return first_level.sort(
            suffix_pass.suffixes(batches, hot_anchors.value), run_strings
        )

    def extract_spans(group: pa.Table) -> pa.Table:
        run, spans = _merge_and_deduplicate_runs(group, layout)
        spans = np.concatenate([spans, suffixes.find_duplicate_windows(run, layout)])
        return pa.table({name: spans[name] for name in SPAN_DTYPE.names})

    def group_by_merge_id(runs: DataFrame):
        num_partitions = min(
            layout.buckets, max(get_shuffle_partitions(runs), layout.buckets // 2)
        )
        return runs.repartitionById(num_partitions, "merge").groupBy("merge")

    # Sort the input so that a task retried after executor loss emits identical runs.
    runs = (
        prepare_for_python_udf(texts)
        .sortWithinPartitions("doc_id")
        .mapInArrow(sort_partition, _RUN_SCHEMA)
    )
    for level in remaining_levels:
        runs = group_by_merge_id(runs).applyInArrow(_make_splitter(level), _RUN_SCHEMA)
    return group_by_merge_id(runs).applyInArrow(extract_spans, _SPAN_SCHEMA)


def _make_splitter(level: _MergeLevel):
    return lambda group: level.split(group)


def _bucket_spans(num_buckets: int, fan_out: int) -> list[int]:
    """Return the number of buckets per merge at each level, down to one, using the fewest levels of equal fan-out."""
    num_levels = 1
    while fan_out**num_levels < num_buckets:
        num_levels += 1
    level_fan_out = math.ceil(num_buckets ** (1 / num_levels))
    return [level_fan_out**level for level in reversed(range(num_levels))]


def _find_hot_anchors(
    texts: DataFrame, layout: AnchorLayout, run_strings: int
) -> np.ndarray:
    """Return the sorted hashes of anchors with too many distinct strings for one bucket.

    Hot anchors are estimated from a sample. This affects only load balancing, never the result.
    """

    def hash_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for strings, _ in suffixes.generate_anchored_suffixes(
            batches, layout, np.empty(0, np.uint64)
        ):
            lengths = {"anchor": layout.anchor, "string": layout.width}
            yield pa.record_batch(
                {
                    name: suffixes.prefix_hashes(strings, n).view(int)
                    for name, n in lengths.items()
                }
            )

    sample = texts.sample(min(1.0, _SAMPLED_STRINGS / (run_strings / 10)), seed=0)
    anchor_counts = (
        sample.mapInArrow(hash_suffixes, "anchor long, string long")
        .distinct()
        .groupBy("anchor")
        .count()
    )
    hot_anchors = (
        anchor_counts.filter(col("count") >= _SAMPLED_STRINGS)
        .orderBy(desc("count"))
        .limit(MAX_HOT_ANCHORS)
    )
    return np.sort(hot_anchors.toArrow()["anchor"].to_numpy().view(np.uint64))


def _rebatch_arrays(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]], min_rows: int
) -> Iterator[tuple[np.ndarray, ...]]:
    buffer, row_count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        row_count += len(chunk[0])
        if row_count >= min_rows:
            batch = tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
            row_count = 0
            yield batch
    if row_count:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _merge_and_deduplicate_runs(
    group: pa.Table, layout: AnchorLayout
) -> tuple[SortedRun, np.ndarray]:
    """Merge and deduplicate the group's runs. Return the merged run with the new and previously found spans."""
    run, spans = suffixes.deduplicate_run(
        merge_front_coded(group["run"].to_pylist(), layout.width), layout
    )
    return run, np.concatenate(
        [spans, np.frombuffer(b"".join(group["spans"].to_pylist()), SPAN_DTYPE)]
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, doc_spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(bound for span in doc_spans for bound in (span["start"], span["end"])),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    return pa.array(
        (
            remove_from_text(text.as_py(), doc_spans.as_py())
            for text, doc_spans in zip(texts, spans)
        ),
        pa.binary(),
    )
