"""Distributed connected components using iterative graph contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.execution import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Label each ``node`` with the minimum node ID in its ``component``, given bigint edge columns ``a`` and ``b``.

    Each task contracts its local edges into star graphs. Stars that share a node are linked by an edge between
    their roots, and these edges form the smaller graph for the next level. Recursion depth is logarithmic in the
    number of edges, regardless of the graph's diameter.
    """
    star_edges = materialize(
        edges.select("a", "b").mapInArrow(_contract_edges, "node bigint, root bigint")
    )
    parents = materialize(star_edges.groupBy("node").agg(F.min("root").alias("parent")))
    root_edges = (
        star_edges.join(parents, "node")
        .where("root != parent")
        .selectExpr("root AS a", "parent AS b")
    )
    root_edges = materialize(root_edges.distinct())
    num_edges = root_edges.count()
    if not num_edges:
        return parents.withColumnRenamed("parent", "component")
    # Co-locate edges by their smaller endpoint hash. Unlike hash partitioning, range partitioning splits the edges
    # of a high-degree node across partitions, which avoids skew.
    hashes = [F.xxhash64(endpoint, F.lit(depth)) for endpoint in "ab"]
    shuffled = root_edges.repartitionByRange(
        math.ceil(num_edges / EDGES_PER_TASK), F.least(*hashes), F.greatest(*hashes)
    )
    labels = materialize(
        connected_components(shuffled, depth + 1).withColumnRenamed("node", "parent")
    )
    return parents.join(labels, "parent", "left").select(
        "node", F.coalesce("component", "parent").alias("component")
    )


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node ID in each node's component, for an in-memory graph with IDs 0 to ``num_nodes`` - 1."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_buffer, num_edges = [], 0
    for batch in batches:
        edge_buffer.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        num_edges += len(batch)
        if num_edges >= 2 * EDGES_PER_TASK:
            yield _build_star_edges(np.hstack(edge_buffer))
            edge_buffer, num_edges = [], 0
    if num_edges:
        yield _build_star_edges(np.hstack(edge_buffer))


def _build_star_edges(endpoints: np.ndarray) -> pa.RecordBatch:
    nodes, indices = np.unique(endpoints, return_inverse=True)
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes[
                local_connected_components(len(nodes), *indices.reshape(2, -1))
            ],
        }
    )
