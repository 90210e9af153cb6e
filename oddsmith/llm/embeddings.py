"""Near-duplicate detection for embeddings using random-hyperplane locality-sensitive hashing (LSH).

Two vectors at angle t lie on the same side of a random hyperplane with probability 1 - t / pi; see Charikar,
"Similarity estimation techniques from rounding algorithms" (2002). Each hash table buckets a vector by the signs
of its random projections. Candidate pairs that share a bucket are verified by exact cosine similarity.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.batches import to_list_array, to_matrix
from oddsmith.execution import materialize_with_cleanup, materialize
from oddsmith.functions.columns import column
from oddsmith.llm.arrays import mix64
from oddsmith.llm.components import connected_components, local_connected_components
from oddsmith.llm.rows import KeyedTable
from oddsmith.llm.tiles import Tiles, choose_leaders

# Each table has about 2 ** _SPARE_BITS buckets per vector, so dissimilar vectors rarely collide.
_SPARE_BITS = 10
_MAX_TABLES = 256
_VECTORS_PER_BATCH = 1024


@dataclass(frozen=True)
class HyperplaneLsh:
    """Random-hyperplane LSH with ``tables`` hash tables of ``bits`` hyperplanes each."""

    tables: int
    bits: int
    seed: int = 0

    @classmethod
    def sized(
        cls, num_vectors: int, threshold: float, miss_rate: float, seed: int = 0
    ) -> Self:
        """Choose LSH parameters for ``num_vectors`` with a false negative rate of at most ``miss_rate`` at ``threshold``."""
        collision_prob = min(1 - math.acos(threshold) / math.pi, 1 - 1e-9)
        for bits in range(min(num_vectors.bit_length() + _SPARE_BITS, 52), 0, -1):
            num_tables = math.ceil(
                math.log(miss_rate) / math.log1p(-(collision_prob**bits))
            )
            if num_tables <= _MAX_TABLES:
                break
        return cls(num_tables, bits, seed)

    def buckets(self, vectors: pa.Array, groups: pa.Array) -> pa.Array:
        """Return each vector's bucket id in every table, salted by group to keep groups separate."""
        signatures = np.zeros((len(vectors), self.tables), np.uint64)
        dims = vectors.value_lengths().to_numpy()
        for dim in np.unique(dims):
            hyperplanes = np.random.default_rng(self.seed).standard_normal(
                (dim, self.tables * self.bits)
            )
            dim_rows = np.flatnonzero(dims == dim)
            for rows in np.array_split(
                dim_rows, math.ceil(len(dim_rows) / _VECTORS_PER_BATCH)
            ):
                sign_bits = (
                    _rescale_vectors(vectors.take(rows)) @ hyperplanes > 0
                ).reshape(len(rows), self.tables, self.bits)
                signatures[rows] = sign_bits @ 2.0 ** np.arange(self.bits)
        signatures |= np.arange(self.tables, dtype=np.uint64) << self.bits
        buckets = mix64(signatures) ^ groups.to_numpy().view(np.uint64)[:, None]
        return to_list_array(
            buckets.view(np.int64).ravel(), np.full(len(vectors), self.tables)
        )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    id_column: str = "vec_id",
    embedding: str = "embedding",
    within: str | None = None,
    miss_rate: float = 1e-7,
    seed: int = 0,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the first id in the connected component) and ``kept`` (true for that row).

    Two rows are linked if their double-precision cosine similarity is at least ``threshold`` and, when ``within`` is
    given, they have the same non-null value in that column. A pair exactly at the threshold is missed with
    probability at most ``miss_rate``, regardless of dataset size. Identical vectors are always linked.

    Null, empty and zero vectors are never linked, nor are vectors with a null or non-finite element. Vectors of
    different dimensions are never linked to each other.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError("The threshold and the miss rate must lie between 0 and 1.")
    label = column(within) if within else F.lit(0)
    content = F.struct(
        column(embedding).cast("array<double>").alias("vector"),
        label.cast("string").alias("label"),
    )
    keyed = KeyedTable(vectors, id_column, content)

    def find_clusters() -> DataFrame:
        rows = keyed.rows.select("key", "content.*")
        is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
        valid_rows = rows.where(
            F.col("label").isNotNull()
            & is_finite
            & F.exists("vector", lambda x: x != 0)
        )
        # Identify exact duplicates by two differently salted hashes of the label and vector.
        valid_rows = valid_rows.withColumns(
            {f"digest{n}": F.xxhash64(F.lit(n), "label", "vector") for n in (1, 2)}
        )
        digests = materialize(valid_rows.select("key", "digest1", "digest2"))
        exact_groups = digests.groupBy("digest1", "digest2").agg(
            F.min("key").alias("node"), F.count("*").alias("copies")
        )
        exact_groups = materialize(exact_groups)
        distinct_vectors = materialize(
            rows.join(exact_groups.select(F.col("node").alias("key"), "copies"), "key")
        )
        edges = _find_verified_edges(
            distinct_vectors,
            HyperplaneLsh.sized(distinct_vectors.count(), threshold, miss_rate, seed),
            threshold,
        )
        components = connected_components(edges.where("a != b"))
        link_counts = edges.groupBy(F.col("a").alias("node")).agg(
            F.sum("links").alias("links")
        )
        exact_groups = materialize(
            exact_groups.join(components, "node", "left")
            .join(link_counts, "node", "left")
            .fillna({"links": 0})
        )
        joined = digests.join(exact_groups, ["digest1", "digest2"])
        clusters = joined.selectExpr(
            "key",
            "links + copies - 1 AS n_links",
            "coalesce(component, node) AS component",
        )
        return keyed.with_component_ids(clusters)

    output_columns = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "component_id": F.expr("IF(component IS NULL, id, component_id)"),
        "kept": F.coalesce("component", "key") == F.col("key"),
    }
    return keyed.restore(
        keyed.joined_with(
            materialize_with_cleanup(vectors.sparkSession, find_clusters)
        ),
        output_columns,
    )


def _find_verified_edges(
    vectors_df: DataFrame, lsh: HyperplaneLsh, threshold: float
) -> DataFrame:
    """Return materialized edges from ``a`` to ``b``, each contributing ``links`` to the link count of ``a``."""

    def compute_buckets(vectors: pa.Array, groups: pa.Array) -> pa.Array:
        return lsh.buckets(vectors, groups)

    vectors_df = vectors_df.withColumn("group", F.xxhash64("label", F.size("vector")))
    hashed = vectors_df.withColumn(
        "buckets",
        F.arrow_udf(compute_buckets, "array<bigint>").asNondeterministic()(
            "vector", "group"
        ),
    )
    postings = hashed.select("key", F.explode("buckets").alias("token"))
    bucket_sizes = materialize(postings.groupBy("token").count().where("count > 1"))
    candidates = postings.join(bucket_sizes, "token").groupBy("key")
    candidates = materialize(
        candidates.agg(
            F.collect_list("token").alias("tokens"), F.sum("count").alias("rank")
        )
    )
    leaders = choose_leaders(
        candidates.select("key", "rank", F.explode("tokens").alias("token"))
    )
    payload = F.struct("vector", "copies", "group", "buckets").alias("payload")
    payload_bytes = (8 * (F.size("vector") + lsh.tables)).alias("bytes")
    members = leaders.join(hashed, "key").select(
        "key", "leader", "tokens", payload, payload_bytes
    )

    def is_within_half_angle(left: Column, right: Column) -> Column:
        """Test against half the threshold angle. Two vectors this close to a third link by the triangle inequality."""
        x, y = left["vector"], right["vector"]
        cosine = F.try_divide(_dot(x, y), F.sqrt(_dot(x, x)) * F.sqrt(_dot(y, y)))
        return (left["group"] == right["group"]) & cosine.between(
            math.cos(math.acos(threshold) / 2) + 1e-9, 2
        )

    tiles = Tiles(members, is_within_half_angle)
    core_members = tiles.placed.where("core").select("key", "leader", "payload.copies")
    core_sizes = materialize(
        core_members.groupBy("leader").agg(F.sum("copies").alias("total"))
    )
    core_edges = core_members.join(core_sizes, "leader").selectExpr(
        "key AS a", "leader AS b", "total - copies AS links"
    )
    tile_edges = tiles.apply(
        lambda tile, split: _verify(tile, split, threshold),
        "a bigint, b bigint, links bigint",
    )
    return materialize(tile_edges.union(core_edges))


def _dot(x: Column, y: Column) -> Column:
    return F.aggregate(
        F.zip_with(x, y, lambda p, q: p * q),
        F.lit(0.0),
        lambda acc, product: acc + product,
    )


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring, without losing precision."""
    matrix = to_matrix(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _verify(
    tile: pa.RecordBatch, split: int, threshold: float
) -> dict[str, np.ndarray]:
    """Verify a tile's pairs and return each linked vector's link count and the first key in its local component."""
    left = slice(split)
    right = slice(split % len(tile), None)
    matrix = _rescale_vectors(tile["vector"])
    keys = tile["key"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    buckets = tile["buckets"].flatten().to_numpy().reshape(len(tile), -1)
    groups = tile["group"].to_numpy()
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    a, b = np.nonzero(
        matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
        >= threshold
    )
    b += right.start
    pending = np.flatnonzero((a < b) & (groups[a] == groups[b]))
    shares_bucket = np.zeros(len(a), bool)
    for table in buckets.T:
        shares_bucket[pending] = table[a[pending]] == table[b[pending]]
        pending = pending[~shares_bucket[pending]]
        if not len(pending):
            break
    a, b = a[shares_bucket], b[shares_bucket]
    link_counts = (
        np.bincount(a, copy_counts[b], len(tile))
        + np.bincount(b, copy_counts[a], len(tile))
    ).astype(np.int64)
    has_links = link_counts > 0
    return {
        "a": keys[has_links],
        "b": keys[local_connected_components(len(tile), a, b)[has_links]],
        "links": link_counts[has_links],
    }
