"""Weighted source mixing using systematic sampling.

Each source's documents are sorted, and a cumulative sum of their expected copy counts is shifted by
one random offset. A document is emitted once for each integer its interval of that sum crosses.
Documents are ordered by ascending size bucket, so all sizes are sampled proportionally and a
source deviates from its target by at most roughly the size of its largest document.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    expr,
    floor,
    inline,
    isnull,
    least,
    lit,
    log2,
    map_from_arrays,
    pmod,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from quarterwatch.functions.cells import quote_identifier
from quarterwatch.llm.steps import stored
from quarterwatch.operators.ranking import with_rank
from quarterwatch.session import temporary_folder, task_count

# Adds ``weight`` to a materialized DataFrame that has one row per ``source`` with its ``source_size``.
WeightFn = Callable[[DataFrame], DataFrame]

# Number of size buckets per power of two. Documents are ordered by bucket, then randomly within it.
_CLASSES_PER_DOUBLING = 8
# Decimal sums are exact, so they do not depend on how documents are partitioned into blocks.
_DECIMAL_TYPE = "decimal(18, 12)"


@dataclass(frozen=True)
class Mixture:
    """Configuration for allocating a budget of ``budget_share`` times the corpus size across sources by weight.

    Each target is capped at ``max_epochs`` times its source's size; the excess is redistributed to other sources.
    """

    weigh: WeightFn
    budget_share: float
    max_epochs: float
    seed: int = 0


def cyclic_weights(weights: Sequence[float]) -> WeightFn:
    """Return a function that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        keyed_df = sources.withColumns(
            {"everything": lit(0), "is_unnamed": isnull("source")}
        )
        ranked_df = with_rank(keyed_df, ["everything"], ["is_unnamed", "source"])
        index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked_df.select(
            *sources.columns,
            lit([float(weight) for weight in weights])[index].alias("weight")
        )

    return assign_weights


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> WeightFn:
    """Return a function that looks up each source's weight by name, defaulting to ``others``."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_map = map_from_arrays(
            lit(list(weights)), lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", coalesce(weight_map[col("source")], lit(float(others)))
        )

    return assign_weights


def plan_mix(docs: DataFrame, size: Column, mixture: Mixture) -> DataFrame:
    """Return the sampling plan: ``doc_id``, ``source``, ``size``, ``source_size``, source ``target`` and ``copies``.

    The result depends on the seed, but not on partitioning. The input is read twice and shuffled once.
    A null size counts as 0, null sources form one group, and a source of size 0 gets no copies. Each
    row is treated as a separate document, including duplicates and rows with a null id. Other columns
    are ignored, and empty input returns no rows.
    """
    sampled_df = _sample_copy_counts(docs, size, mixture)
    return sampled_df.select(
        "row.doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, size: Column, mixture: Mixture) -> DataFrame:
    """Replicate each row by its ``plan_mix`` copy count, leaving its columns unchanged."""
    return _sample_copy_counts(docs, size, mixture).select(
        inline(array_repeat("row", col("copies")))
    )


def with_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` to sources with a ``source_size`` and a ``weight``.

    Uses water-filling: the target per unit of weight is raised until no further source reaches its cap.
    Each iteration runs one aggregation.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_scale = (
            (budget_share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", least(cap, weight * scale))
        scale = next_scale


def _sample_copy_counts(docs: DataFrame, size: Column, mixture: Mixture) -> DataFrame:
    """Compute ``copies`` from per-block cumulative sums, so no single task has to process an entire source."""
    keyed_df = _assign_sampling_blocks(docs, size, mixture.seed)
    with temporary_folder(docs.sparkSession) as tmp_dir:
        aggregations = (count("*").alias("documents"), F.sum("size").alias("size"))
        blocks = stored(keyed_df.groupBy("block").agg(*aggregations), tmp_dir)
        sources = stored(
            blocks.groupBy("block.source").agg(F.sum("size").alias("source_size")),
            tmp_dir,
        )
        targets = with_source_targets(
            stored(mixture.weigh(sources), tmp_dir),
            mixture.budget_share,
            mixture.max_epochs,
        )
        offsets = stored(_compute_block_offsets(blocks, targets, mixture.seed))

    window = (
        Window.partitionBy("block")
        .orderBy("lot", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = keyed_df.join(offsets, "block").withColumn(
        "end", col("start") + F.sum("expected").over(window)
    )
    return cumulative_df.withColumn(
        "copies", expr("int(floor(end) - floor(end - expected))")
    )


def _assign_sampling_blocks(docs: DataFrame, size: Column, seed: int) -> DataFrame:
    """Assign each ``row`` a random sort key (``lot``) and a ``block``, a contiguous range of its sorted source."""
    rows = docs.select(
        struct(*map(quote_identifier, docs.columns)).alias("row"),
        "source",
        coalesce(size.cast("long"), lit(0)).alias("size"),
        xxhash64("doc_id", lit(seed)).alias("lot"),
    )
    size_bucket = floor(log2(col("size") + 1) * _CLASSES_PER_DOUBLING)
    hash_bucket = shiftright("lot", 64 - task_count(docs).bit_length())
    return rows.withColumn(
        "block",
        struct("source", size_bucket.alias("size_class"), hash_bucket.alias("stretch")),
    )


def _compute_block_offsets(
    blocks: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Compute each block's ``expected`` copies per document and cumulative ``start``, including the source offset."""
    expected = coalesce(try_divide("target", "source_size"), lit(0.0)).cast(
        _DECIMAL_TYPE
    )
    offset = (pmod(xxhash64("source", lit(seed)), lit(10**9)) / 10**9).cast(
        _DECIMAL_TYPE
    )
    preceding_window = (
        Window.partitionBy("source")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_doc_count = coalesce(
        F.sum("documents").over(preceding_window), lit(0)
    ).cast("decimal(15, 0)")
    return (
        blocks.join(targets, col("block.source").eqNullSafe(col("source")))
        .withColumn("expected", expected)
        .withColumn("start", offset + preceding_doc_count * col("expected"))
        .select("block", "source_size", "target", "expected", "start")
    )
