"""Distributed connected components, without loading the whole graph on one machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, collect_set

from quarterwatch.llm.steps import salted_join, stored

EDGE_SCHEMA = "node long, parent long"
# Number of edges a task buffers before contracting them.
EDGES_PER_FOREST = 1_000_000


def connected_components(
    edges_df: DataFrame, scratch_dir: str | None = None
) -> DataFrame:
    """Return each non-root ``node`` in the edge list with its ``root``, the smallest node in its component.

    Each iteration contracts a task's edges into stars, connects each node's parents, and applies
    pointer jumping. Iterations are persisted under ``scratch_dir`` and repeat until only stars remain.
    To avoid skew, edges are partitioned by their larger endpoint, never by a star's center.
    """
    while True:
        forest_df = edges_df.repartition("node").mapInArrow(
            _contract_edges, EDGE_SCHEMA
        )
        # A node has at most one parent per forest it appears in.
        parent_sets_df = forest_df.groupBy("node").agg(
            collect_set("parent").alias("parents")
        )
        parents_df = stored(
            parent_sets_df.withColumn("parent", array_min("parents")), scratch_dir
        )
        grandparents_df = parents_df.selectExpr(
            "node AS parent", "parent AS grandparent"
        )
        ancestors_df = salted_join(
            parents_df, grandparents_df, "parent", "node", "left"
        )
        if ancestors_df.filter(
            "size(parents) > 1 OR grandparent IS NOT NULL"
        ).isEmpty():
            return parents_df.selectExpr("node", "parent AS root")
        # Many nodes can connect the same two parents; deduplicate so each task shuffles that edge once.
        edges_df = ancestors_df.selectExpr(
            "explode(array_append(array_remove(parents, parent), node)) AS node",
            "coalesce(grandparent, parent) AS parent",
        ).distinct()


def build_star_forests(
    edge_batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Yield edges from nodes to smaller parents that preserve the input's connectivity, using bounded memory."""
    buffered, num_edges = [], 0
    for edge_batch in edge_batches:
        buffered.append(np.stack(edge_batch))
        num_edges += len(edge_batch[0])
        if num_edges >= EDGES_PER_FOREST:
            yield _build_stars(np.concatenate(buffered, axis=1))
            buffered, num_edges = [], 0
    if num_edges:
        yield _build_stars(np.concatenate(buffered, axis=1))


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return build_star_forests(
        (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
    )


def _build_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, edges = np.unique(edges, return_inverse=True)
    node_indices = np.arange(len(nodes))
    root = node_indices.copy()
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = root != node_indices
    return pa.record_batch({"node": nodes[is_leaf], "parent": nodes[root[is_leaf]]})
