"""Exact and fuzzy line deduplication using a self-join on deletion neighbourhoods.

Two lines within k edits become equal once at most k characters are deleted from each. Lines are therefore joined on
the hashes of these deletion variants, and candidate pairs are verified. See Bocek, Hunt and Stiller, "Fast
similarity search in large dictionaries" (2007).

A line has one variant per character, so two lossless pruning steps run first. Exact duplicates are merged, and
lines that share no segment with another line are skipped, since k edits leave one of k + 1 segments intact.
"""

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.execution import (
    materialize_with_cleanup,
    prepare_lookup_table,
    materialize,
)
from oddsmith.functions.columns import evaluate_once
from oddsmith.llm.arrays import (
    HASH_MULTIPLIER,
    to_code_points,
    concat_ranges,
    mix64,
    slice_by_bytes,
    slice_by_weight,
)
from oddsmith.llm.rows import KeyedTable, make_text_udf, to_valid_utf8

_VARIANTS_PER_BATCH = 1 << 18
# Two 64-bit hashes that together form a line's deduplication key.
_DIGEST_COLUMNS = ["digest1", "digest2"]


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every line within ``max_edits`` of an earlier line, and add ``n_lines`` and ``n_removed``.

    Texts are split on line feeds. Lines are ordered by row, then by position in the text, and removed lines still
    count as earlier occurrences. An edit inserts, deletes or replaces one character. Whitespace-only lines are
    always kept and never match. A null text stays null and has no lines; an empty text has one line.

    Each near-duplicate candidate generates about ``length ** max_edits`` variants, so ``max_edits`` above 1 is
    only practical for short lines.
    """
    if max_edits < 0:
        raise ValueError("The number of edits must not be negative.")
    keyed = KeyedTable(docs, id_column, to_valid_utf8(text))
    lines = F.split("content", "\n")
    removals = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_lines_to_remove(
            keyed.rows.select("key", lines.alias("lines")), max_edits
        ),
    )
    with_removals = keyed.joined_with(removals).withColumn(
        "removed", F.coalesce("removed", F.array())
    )

    def rebuild_text(doc_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(doc_lines) - 1), "removed"
        )
        return F.array_join(F.transform(retained_indices, lambda i: doc_lines[i]), "\n")

    output_columns = {
        text: F.when(
            F.size("removed") > 0, evaluate_once(lines, rebuild_text)
        ).otherwise(F.col("content")),
        "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("bigint"),
        "n_removed": F.size("removed").cast("bigint"),
    }
    return keyed.restore(with_removals, output_columns)


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the edit distance between two strings is at most ``max_edits``."""
    if abs(len(left) - len(right)) > max_edits or not max_edits:
        return left == right
    lengths = range(1, min(len(left), len(right)) + 1)
    prefix_length = bisect.bisect(
        lengths, False, key=lambda length: left[:length] != right[:length]
    )
    edit_offsets = (1, 1), (1, 0), (0, 1)
    return any(
        is_within_edit_distance(
            left[prefix_length + i :], right[prefix_length + j :], max_edits - 1
        )
        for i, j in edit_offsets
    )


def _find_lines_to_remove(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return each ``key`` that has duplicate lines, with the line numbers to drop in ``removed``."""
    # With a non-outer explode, Spark would split every text a second time just to check that the array is non-empty.
    lines = texts.select(
        "key", F.posexplode_outer("lines").alias("number", "line")
    ).where(F.col("line").rlike(r"\S"))
    digests = [F.xxhash64(F.lit(name), "line").alias(name) for name in _DIGEST_COLUMNS]
    lines = lines.withColumn("length", F.length("line"))
    line_index = materialize(
        lines.select(
            "key", "number", *digests, _segment_keys(max_edits).alias("segments")
        )
    )
    earliest = F.min(F.struct("key", "number", "segments")).alias("first")
    distinct_lines = materialize(
        line_index.groupBy(_DIGEST_COLUMNS)
        .agg(earliest, F.count("*").alias("n"))
        .select(*_DIGEST_COLUMNS, "n", "first.*")
    )
    repeated = distinct_lines.where("n > 1").select(
        *_DIGEST_COLUMNS, F.struct("key", "number").alias("first")
    )
    exact_duplicates = line_index.join(repeated, _DIGEST_COLUMNS).where(
        F.struct("key", "number") != F.col("first")
    )
    near_duplicates = _find_near_duplicate_lines(
        _find_candidate_lines(distinct_lines, texts), max_edits
    )
    duplicates = exact_duplicates.select("key", "number").union(near_duplicates)
    return duplicates.groupBy("key").agg(F.collect_set("number").alias("removed"))


def _segment_keys(max_edits: int) -> Column:
    """Hash segments of ``line`` into blocking keys. Any two lines within ``max_edits`` share at least one key.

    The shorter line of a pair determines the segment size. The first and last segments are anchored to the start and
    end of both lines; the others may shift by up to ``max_edits``.
    """
    keys = []
    for length_diff in range(max_edits + 1):
        shorter_length = F.col("length") - length_diff
        size = F.floor(shorter_length / (max_edits + 1)).cast("int")
        starts = [(0, F.lit(0)), (max_edits, F.col("length") - size)]
        starts += [
            (n, size * n + shift)
            for n in range(1, max_edits)
            for shift in range(-max_edits, max_edits + 1)
        ]
        keys += [
            F.xxhash64(shorter_length, F.lit(n), F.substring("line", start + 1, size))
            for n, start in starts
        ]
    return F.array_distinct(F.array(*keys))


def _find_candidate_lines(distinct_lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialize the ``key``, ``number`` and ``line`` of distinct lines that share a segment with another line."""
    segments = distinct_lines.select(
        "key", "number", F.explode("segments").alias("segment")
    )
    shared_segments = materialize(
        segments.groupBy("segment").count().where("count > 1").select("segment")
    )
    candidates = (
        segments.join(shared_segments, "segment")
        .groupBy("key")
        .agg(F.collect_set("number").alias("numbers"))
    )
    exploded_lines = F.inline(
        F.expr("transform(numbers, n -> struct(n AS number, lines[n] AS line))")
    )
    return materialize(
        texts.join(prepare_lookup_table(candidates), "key").select(
            "key", exploded_lines
        )
    )


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``key`` and ``number`` of distinct lines within ``max_edits`` of an earlier line.

    Lines that produce a variant by deleting at the same positions align equally well with any other line. The
    earliest one therefore represents the group, which avoids a quadratic number of pairs for common variants.
    """
    schema = "key bigint, number int, variant bigint, gaps bigint"
    variants = lines.mapInArrow(
        lambda batches: _generate_variant_batches(batches, max_edits), schema
    )
    variants = variants.select(
        "variant", "gaps", F.struct("key", "number").alias("place")
    )
    shared_variants = materialize(
        variants.groupBy("variant").count().where("count > 1").select("variant")
    )
    variants = materialize(variants.join(shared_variants, "variant"))
    earliest = variants.groupBy("variant", "gaps").agg(F.min("place").alias("earlier"))
    # Deduplicate both join sides, since a run of identical characters produces the same variant many times.
    occurrences, earliest = (
        materialize(df.drop("gaps").distinct()) for df in (variants, earliest)
    )
    pairs = (
        occurrences.join(earliest, "variant")
        .where("earlier < place")
        .select("place", "earlier")
        .distinct()
    )
    texts = lines.select(F.struct("key", "number").alias("place"), "line")
    pairs = pairs.join(texts.toDF("earlier", "other"), "earlier").join(texts, "place")

    def verify_pairs(left: pa.Array, right: pa.Array) -> list[list[bool]]:
        return [
            [
                is_within_edit_distance(*pair, max_edits)
                for pair in zip(left.to_pylist(), right.to_pylist())
            ]
        ]

    return pairs.where(
        make_text_udf(verify_pairs, "close boolean")("line", "other")["close"]
    ).select("place.*")


def _generate_variant_batches(
    batches: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["line"]):
            line_ids = batch[chunk].select(["key", "number"])
            for rows, variant_hashes, gap_hashes in generate_deletion_variants(
                batch["line"][chunk], max_edits
            ):
                yield line_ids.take(rows).append_column(
                    "variant", variant_hashes
                ).append_column("gaps", gap_hashes)


def generate_deletion_variants(
    lines: pa.Array, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, variant hashes and deletion-position hashes for all deletions of up to ``max_edits`` characters.

    A polynomial rolling hash lets each variant's hash be computed from prefix sums in constant time.
    """
    code_points, offsets = to_code_points(lines)
    powers = np.cumprod(np.full(np.diff(offsets).max(), HASH_MULTIPLIER))
    terms = (
        mix64(code_points + HASH_MULTIPLIER)
        * powers[concat_ranges(0, np.diff(offsets))]
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])

    def expand_variants(
        rows: np.ndarray,
        starts: np.ndarray,
        prefix_hashes: np.ndarray,
        gap_hashes: np.ndarray,
        num_deleted: int,
    ) -> Iterator:
        """Yield variants recursively. ``prefix_hashes`` covers the text retained before ``starts``; the rest is intact."""
        shift = np.uint64(pow(int(HASH_MULTIPLIER), -num_deleted, 2**64))
        ends = offsets[rows + 1]
        yield rows, (
            prefix_hashes + (prefix_sums[ends] - prefix_sums[starts]) * shift
        ).view(np.int64), gap_hashes.view(np.int64)
        for chunk in (
            slice_by_weight(ends - starts, _VARIANTS_PER_BATCH)
            if num_deleted < max_edits
            else ()
        ):
            suffix_lengths = ends[chunk] - starts[chunk]
            parent = np.repeat(np.arange(chunk.start, chunk.stop), suffix_lengths)
            delete_pos = concat_ranges(starts[chunk], suffix_lengths)
            gap_pos = (delete_pos - offsets[rows[parent]] - num_deleted + 1).view(
                np.uint64
            )
            next_prefix_hashes = (
                prefix_hashes[parent]
                + (prefix_sums[delete_pos] - prefix_sums[starts[parent]]) * shift
            )
            yield from expand_variants(
                rows[parent],
                delete_pos + 1,
                next_prefix_hashes,
                gap_hashes[parent] * HASH_MULTIPLIER + gap_pos,
                num_deleted + 1,
            )

    yield from expand_variants(
        np.arange(len(lines)), offsets[:-1], *np.zeros((2, len(lines)), np.uint64), 0
    )
