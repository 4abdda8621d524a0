"""Approximate nearest-neighbour search over unit vectors, using random-hyperplane LSH.

Vectors that share a bucket in any of several hash tables are compared. Each bucket is scored with
one bounded matrix product and emits only the best match per vector, never all pairs.

Vectors with a common factor lie on the same side of most hyperplanes, which skews bucket sizes.
Oversized buckets are repeatedly split by new hyperplanes through their centroid until none exceeds
``tile_size``. This bounds the comparisons per vector in each table without dropping any vectors.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    ceil,
    col,
    log2,
    posexplode,
    size,
    xxhash64,
)

from quarterwatch.operators.groups import keep_top_row_per_key
from quarterwatch.session import materialize

_MEAN_BUCKET_SIZE = 256
_MIN_BITS = 3
# Hyperplanes cannot separate duplicate vectors, which lie within this tolerance of any plane through their centroid.
_HYPERPLANE_TOLERANCE = 0.005
_MATCH_SCHEMA = "id string, similarity double, partner string"


@dataclass(frozen=True)
class SearchConfig:
    """Recall target and bucket size limit for the LSH search.

    Outside oversized buckets, a neighbour with cosine similarity of at least ``similarity`` is missed
    with probability at most ``miss_rate``. Within one, recall improves the closer the neighbour is
    relative to the rest of the bucket. No all-pairs comparison covers more than ``tile_size`` vectors.
    """

    similarity: float = 0.95
    miss_rate: float = 0.01
    tile_size: int = 2048
    seed: int = 0

    def hash_shape(self, vectors: int) -> tuple[int, int]:
        """Return the number of hash tables and bits per table. Both grow with the data to keep bucket sizes stable."""
        num_bits = max(
            _MIN_BITS, math.ceil(math.log2(max(vectors / _MEAN_BUCKET_SIZE, 1)))
        )
        collision_probability = (1 - math.acos(self.similarity) / math.pi) ** num_bits
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-collision_probability)),
            num_bits,
        )


def find_nearest_neighbours(
    vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each vector's approximate nearest neighbour (``partner``) and their cosine ``similarity``.

    Input rows must have a unique string ``id`` and a unit-length ``vector``.
    """
    matches = (
        assign_lsh_buckets(vectors, config)
        .groupBy("bucket")
        .applyInArrow(_find_best_matches, _MATCH_SCHEMA)
    )
    return keep_top_row_per_key(matches, ["id"], ["similarity", "partner"])


def assign_lsh_buckets(
    vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each ``id`` and ``vector`` once per hash table, assigned to a ``bucket`` of at most ``tile_size`` rows."""
    materialized = materialize(vectors)
    count, dimensions = materialized.agg(F.count("*"), F.max(size("vector"))).first()
    hashed = materialized.select(
        "*",
        posexplode(_lsh_hashes(*config.hash_shape(count), config.seed)).alias(
            "table", "code"
        ),
    )
    pending = hashed.select("id", "vector", xxhash64("table", "code").alias("bucket"))
    finished = []
    centroid = array(*(avg(col("vector")[axis]) for axis in range(dimensions or 1)))
    while True:
        bucket_stats = pending.groupBy("bucket").agg(
            F.count("*").alias("size"), centroid.alias("mean")
        )
        oversized = materialize(bucket_stats.filter(col("size") > config.tile_size))
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finished, pending)
        finished.append(pending.join(oversized, "bucket", "left_anti"))
        num_bits = ceil(log2(2 * col("size") / config.tile_size))
        sub_bucket = arrow_udf(_parts, "long")(
            "vector", "mean", "bucket", num_bits, xxhash64("id", "bucket")
        )
        rebucketed = pending.join(oversized, "bucket").select(
            "id", "vector", xxhash64("bucket", sub_bucket).alias("bucket")
        )
        pending = materialize(rebucketed)


def _lsh_hashes(num_tables: int, num_bits: int, seed: int) -> Column:
    """Return a vector's hash code for each table, with one bit for its side of each hyperplane."""

    @arrow_udf("array<bigint>")
    def lsh_hash_udf(vectors: pa.Array) -> pa.Array:
        matrix = _to_matrix(vectors)
        planes = np.random.default_rng(seed).standard_normal(
            (matrix.shape[1], num_tables * num_bits)
        )
        codes = (matrix @ planes > 0).reshape(-1, num_tables, num_bits) @ (
            1 << np.arange(num_bits)
        )
        return pa.FixedSizeListArray.from_arrays(codes.ravel(), num_tables).cast(
            pa.list_(pa.int64())
        )

    return lsh_hash_udf("vector")


def _parts(
    vectors: pa.Array,
    centroids: pa.Array,
    buckets: pa.Array,
    num_bits: pa.Array,
    tiebreakers: pa.Array,
) -> pa.Array:
    """Assign each vector a sub-bucket using ``num_bits`` random hyperplanes through its bucket's centroid.

    A vector within tolerance of a hyperplane takes that bit from its tiebreaker hash.
    """
    centred = _to_matrix(vectors) - _to_matrix(centroids)
    sub_buckets = np.empty(len(vectors), np.int64)
    sort_order = np.argsort(buckets.to_numpy())
    seeds, starts = np.unique(buckets.to_numpy()[sort_order], return_index=True)
    for seed, indices in zip(seeds.view(np.uint64), np.split(sort_order, starts[1:])):
        bit_positions = np.arange(num_bits[indices[0]].as_py())
        projections = centred[indices] @ np.random.default_rng(seed).standard_normal(
            (centred.shape[1], len(bit_positions))
        )
        hash_bits = np.where(
            abs(projections) > _HYPERPLANE_TOLERANCE,
            projections > 0,
            tiebreakers.to_numpy()[indices, None] >> bit_positions & 1,
        )
        sub_buckets[indices] = hash_bits @ (1 << bit_positions)
    return pa.array(sub_buckets)


def _find_best_matches(bucket: pa.Table) -> pa.Table:
    bucket = bucket.sort_by([("id", "descending")])
    matrix = _to_matrix(bucket["vector"])
    similarities = matrix @ matrix.T
    np.fill_diagonal(similarities, -np.inf)
    best_scores = similarities.max(axis=1)
    neighbour_ids = bucket["id"].take(similarities.argmax(axis=1))
    return pa.table(
        {"id": bucket["id"], "similarity": best_scores, "partner": neighbour_ids}
    ).filter(np.isfinite(best_scores))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)
