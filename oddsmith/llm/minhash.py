"""Near-duplicate document detection using an inverted index on MinHash signature coordinates.

Each distinct shingle set is indexed under every (coordinate, value) pair of its signature. Two signatures share one
posting list per matching coordinate, and a pair becomes a candidate if that count reaches a threshold T. With the
posting lists sorted by length, such a pair must collide within the first n - T + 1 lists of both sets (prefix
filtering). Only those lists are merged; the longer ones are only probed for the pairs already found. See Li, Lu and
Lu, "Efficient merging and filtering algorithms for approximate string searches" (2008). Candidate pairs are verified
against their full shingle sets.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.batches import to_list_array
from oddsmith.execution import materialize_with_cleanup, materialize
from oddsmith.functions.columns import column
from oddsmith.llm.arrays import (
    distinct,
    from_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    rolling_hashes,
)
from oddsmith.llm.components import connected_components
from oddsmith.llm.rows import KeyedTable, make_text_udf
from oddsmith.llm.tiles import Tiles, choose_leaders
from oddsmith.llm.words import WordSpans


@dataclass(frozen=True)
class MinHashSpec:
    """Settings for matching sets of ``shingle_words``-word shingles with Jaccard similarity of at least ``threshold``.

    The false negative rate is at most ``miss_rate`` for a pair exactly at the threshold, and much lower for more
    similar pairs. Identical sets always match, and pairs below the threshold never do.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-7
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.min_collisions < 1:
            raise ValueError(
                "The threshold must be at most 1, and high enough for so few coordinates to detect."
            )

    @property
    def min_collisions(self) -> int:
        n, p = self.coordinates, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    def is_similar(self, intersection_size, total_size):
        """Check the Jaccard threshold in exact arithmetic. ``total_size`` is the sum of the two set sizes."""
        ratio = Fraction(str(self.threshold))
        return (
            intersection_size * ratio.denominator
            >= (total_size - intersection_size) * ratio.numerator
        )


def find_near_duplicates(
    docs: DataFrame,
    spec: MinHashSpec = MinHashSpec(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true only for that row.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than one shingle uses all of its
    words as a single shingle. Null texts and texts without words have no shingles and never match.
    Shingles are compared by their 64-bit hashes.
    """
    keyed = KeyedTable(docs, id_column, column(text).cast("string"))
    groups = materialize_with_cleanup(
        docs.sparkSession,
        lambda: keyed.with_component_ids(_find_components(keyed.rows, spec)),
    )
    results = {name: F.col(name) for name in ("n_shingles", "component_id")}
    return keyed.restore(
        keyed.joined_with(groups),
        results | {"kept": F.col("key") == F.col("component")},
    )


def _find_components(texts: DataFrame, spec: MinHashSpec) -> DataFrame:
    """Return each ``key`` with its ``n_shingles`` and ``component``, the smallest key in its connected component."""
    signature_udf = make_text_udf(
        lambda batch: _compute_signatures(batch, spec),
        "n_shingles bigint, digest binary, signature array<bigint>",
    )
    signatures = materialize(
        texts.select("key", signature_udf("content").alias("signed")).select(
            "key", "signed.*"
        )
    )
    by_digest = signatures.where("n_shingles > 0").groupBy("digest")
    distinct_sets = materialize(
        by_digest.agg(
            F.min("key").alias("key"), F.first("signature").alias("signature")
        )
    )
    components = connected_components(
        materialize(_find_verified_edges(distinct_sets, texts, spec))
    )
    digest_components = materialize(
        distinct_sets.select("digest", F.col("key").alias("node")).join(
            components, "node", "left"
        )
    )
    component = F.coalesce("component", "node", "key").alias("component")
    return signatures.join(digest_components, "digest", "left").select(
        "key", "n_shingles", component
    )


def _find_verified_edges(
    distinct_sets: DataFrame, texts: DataFrame, spec: MinHashSpec
) -> DataFrame:
    """Return enough verified edges (``a``, ``b``) between distinct sets to span every connected component."""
    posting_lists = materialize(_sort_posting_lists(distinct_sets, spec))
    prefixes = posting_lists.select(
        "key", "rank", F.explode(F.slice("lists", 1, "prefix")).alias("token")
    )
    shingle_udf = make_text_udf(
        lambda batch: [to_list_array(*_build_shingle_sets(batch, spec))],
        "shingles array<bigint>",
    )
    members = (
        choose_leaders(prefixes)
        .join(posting_lists, "key")
        .join(texts.select("key", "content"), "key")
    )
    members = members.withColumn("shingles", shingle_udf("content")["shingles"]).select(
        "key",
        "leader",
        "tokens",
        F.struct("lists", "prefix", "shingles").alias("payload"),
        (8.0 * (F.size("lists") + F.size("shingles"))).alias("bytes"),
    )

    def is_match(left: Column, right: Column) -> Column:
        collisions, overlap = (
            F.size(F.array_intersect(left[field], right[field]))
            for field in ("lists", "shingles")
        )
        total_size = F.size(left["shingles"]).cast("bigint") + F.size(right["shingles"])
        return (collisions >= spec.min_collisions) & spec.is_similar(
            overlap.cast("bigint"), total_size
        )

    tiles = Tiles(members, is_match)
    leader_edges = tiles.placed.where("core").selectExpr("key AS a", "leader AS b")
    return tiles.apply(
        lambda tile, split: _find_spanning_edges(tile, split, spec),
        "a bigint, b bigint",
    ).union(leader_edges)


def _sort_posting_lists(distinct_sets: DataFrame, spec: MinHashSpec) -> DataFrame:
    """Return each set's shared posting ``lists``, shortest first, and its ``prefix`` length.

    Singleton lists are omitted because they would sort first and contain no collisions. Sets with too few shared
    lists are dropped. ``rank`` is the total length of a set's lists and measures how typical it is of its group.
    """
    postings = distinct_sets.select("key", F.explode("signature").alias("token"))
    lengths = materialize(postings.groupBy("token").count().where("count > 1"))
    sorted_tokens = F.array_sort(F.collect_list(F.struct("count", "token")))["token"]
    by_set = (
        postings.join(lengths, "token")
        .groupBy("key")
        .agg(sorted_tokens.alias("lists"), F.sum("count").alias("rank"))
    )
    return by_set.withColumn("prefix", F.size("lists") - spec.min_collisions + 1).where(
        "prefix > 0"
    )


def _build_shingle_sets(
    texts: pa.Array, spec: MinHashSpec
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated into one array, and the count per text."""
    words = WordSpans.of(texts, fold_ascii=True)
    width = spec.shingle_words
    counts = words.counts()
    # Zero-pad each text so that a short one still fills a single shingle.
    starts = words.offsets[:-1] + width * np.arange(len(counts))
    padded = np.zeros(len(words.starts) + width * len(counts), np.uint64)
    padded[concat_ranges(starts, counts)] = words.hashes()
    hashes = mix64(rolling_hashes(padded, width)).view(np.int64)
    stops = starts + np.maximum(counts - width + 1, counts > 0)
    shingle_sets = [distinct(hashes[start:stop]) for start, stop in zip(starts, stops)]
    return np.concatenate(shingle_sets), np.array(
        [len(shingles) for shingles in shingle_sets]
    )


def _compute_signatures(
    texts: pa.Array, spec: MinHashSpec
) -> tuple[np.ndarray, pa.Array, pa.ListArray]:
    """Return each shingle set's size, 128-bit digest and signature, with one token per (coordinate, value) pair."""
    shingles, sizes = _build_shingle_sets(texts, spec)
    shingles, non_empty = shingles.view(np.uint64), sizes > 0
    starts = lengths_to_offsets(sizes)[:-1][non_empty]
    # Multiplying by an odd number permutes the 64-bit integers.
    permutations = (
        np.random.default_rng(spec.seed).integers(
            2**64, size=spec.coordinates, dtype=np.uint64
        )
        | 1
    )
    min_hashes = np.stack(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in permutations
        ],
        axis=1,
    )
    tokens = mix64(min_hashes ^ permutations).view(np.int64)
    digests = np.zeros((len(sizes), 2), np.uint64)
    digests[non_empty] = np.stack(
        [np.add.reduceat(lane, starts) for lane in (shingles, mix64(shingles))], axis=1
    )
    digests = from_byte_buffer(
        digests.view(np.uint8).ravel(), 16 * np.arange(len(sizes) + 1), pa.binary()
    )
    return sizes, digests, to_list_array(tokens.ravel(), non_empty * spec.coordinates)


class _SetOverlapCounter:
    """Computes intersection sizes between one set and many others in a list column."""

    def __init__(self, lists: pa.ListArray):
        self.items, unique_values = pd.factorize(lists.flatten().to_numpy())
        self.sizes = lists.value_lengths().to_numpy().astype(np.int64)
        self.starts = lengths_to_offsets(self.sizes)[:-1]
        self._marked = np.zeros(len(unique_values), bool)

    def of(self, row: int) -> np.ndarray:
        return self.items[self.starts[row] : self.starts[row] + self.sizes[row]]

    def common(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        self._marked[self.of(row)] = True
        is_shared = self._marked.take(
            self.items.take(
                concat_ranges(self.starts[other_rows], self.sizes[other_rows])
            )
        )
        self._marked[self.of(row)] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[other_rows])[:-1], dtype=np.int64
        )


def _find_spanning_edges(
    tile: pa.RecordBatch, split: int, spec: MinHashSpec
) -> dict[str, np.ndarray]:
    """Return verified edges that form a spanning forest of a tile, skipping pairs that are already connected."""
    lists = _SetOverlapCounter(tile["lists"])
    shingles = _SetOverlapCounter(tile["shingles"])
    prefix_lengths = tile["prefix"].to_numpy()
    posting_tokens = lists.items[
        concat_ranges(lists.starts[:split], prefix_lengths[:split])
    ]
    order = np.argsort(posting_tokens)
    posting_tokens = posting_tokens[order]
    posting_rows = np.repeat(np.arange(split), prefix_lengths[:split])[order]
    components = np.arange(len(tile))
    edges = []
    min_collisions = spec.min_collisions
    for row in range(split if split < len(tile) else 1, len(tile)):
        prefix = lists.of(row)[: prefix_lengths[row]]
        starts = np.searchsorted(posting_tokens, prefix)
        stops = np.searchsorted(posting_tokens, prefix, "right")
        candidates = np.flatnonzero(
            np.bincount(posting_rows[concat_ranges(starts, stops - starts)])[:row]
        )
        candidates = candidates[components[candidates] != components[row]]
        candidates = candidates[lists.common(row, candidates) >= min_collisions]
        candidates = candidates[
            spec.is_similar(
                shingles.common(row, candidates),
                shingles.sizes[row] + shingles.sizes[candidates],
            )
        ]
        matched_components, first_indices = np.unique(
            components[candidates], return_index=True
        )
        components[np.isin(components, matched_components)] = components[row]
        edges += [(row, neighbor) for neighbor in candidates[first_indices]]
    return dict(
        zip("ab", tile["key"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2).T])
    )
