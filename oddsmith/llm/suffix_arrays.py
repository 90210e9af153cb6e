"""Remove every long byte string that occurs more than once, using suffix arrays over shards of the corpus.

A suffix array only finds repeats within its own shard, so equal strings must be co-located. Each window of the
requested length has an anchor: the minimum hash of its shorter substrings (a minimizer), which depends only on the
window's bytes. Consecutive windows with the same anchor form a fragment. A fragment with a unique anchor contains no
repeat and is never shuffled. The rest are partitioned by their anchor's ``home``, the ID of one of the text buckets
in which the anchor occurs. The anchors of a repeated passage usually share this partition key, so its fragments are
merged and shuffled as one segment.

Hashes are only used for partitioning; removal is decided by comparing the actual bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.execution import materialize_with_cleanup, materialize
from oddsmith.functions.columns import column
from oddsmith.llm import arrays
from oddsmith.llm.induced_sorting import build_plcp_array, build_suffix_array
from oddsmith.llm.rows import KeyedTable, make_text_udf
from oddsmith.llm.spans import (
    SPANS_TYPE,
    remove_spans,
    merge_span_lists,
    merge_spans,
    group_spans_by_key,
    to_span_lists,
)

# An anchor with more fragments than this is a hot key. Its fragments are split again using longer anchors.
MAX_FRAGMENTS_PER_ANCHOR = 256
_BUCKET_BYTES = 1 << 11
_SHARD_BYTES = 1 << 20
# Appended to each fragment in a shard to keep common prefixes short. It does not affect the results.
_SEPARATOR = 0xFF


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, the maximal removed ``spans`` as half-open byte ranges, and the remaining ``kept_bytes``.

    A byte of the UTF-8 encoded text is removed if it is part of a ``length``-byte string that also occurs at another
    position, in another text or in the same one (overlaps count). All occurrences are removed, including the first.
    Matches never cross text boundaries. The output is binary because a span may split a multi-byte character. Null
    texts are treated as empty.
    """
    if length < 1:
        raise ValueError("The length must be positive.")
    keyed = KeyedTable(docs, id_column, column(text).cast("string").cast("binary"))
    segments = keyed.rows.select(
        "key", F.lit(0).cast("bigint").alias("start"), "content"
    )
    repeated_spans = materialize_with_cleanup(
        docs.sparkSession,
        lambda: group_spans_by_key(
            _find_repeated_spans(segments, length, (length + 2) // 3)
        ),
    )
    remove_spans_udf = make_text_udf(
        _remove_byte_spans, f"n_bytes bigint, spans {SPANS_TYPE}, kept_bytes binary"
    )
    return keyed.restore_with_fields(
        keyed.joined_with(repeated_spans), remove_spans_udf("content", "spans")
    )


def _find_repeated_spans(
    segments: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return byte spans (``key``, ``start``, ``end``) covering all repeats in the given text segments.

    A segment holds the ``content`` of text ``key`` starting at byte ``start``. No window belongs to two segments.
    """

    def search_fragments(fragments: DataFrame) -> DataFrame:
        sharded = fragments.repartition("home").sortWithinPartitions("home")
        return sharded.mapInArrow(
            lambda batches: _search_partition(batches, length),
            "key bigint, start bigint, end bigint",
        )

    candidates = materialize(
        _fragments_with_shared_anchors(segments, length, anchor_length)
    )
    spans = search_fragments(candidates.where("home IS NOT NULL"))
    hot_fragments = candidates.where("home IS NULL")
    if hot_fragments.isEmpty():
        return spans
    # Deduplicate hot fragments before the shuffle. An exact duplicate is a repeat over its entire length.
    hot_fragments = hot_fragments.withColumn("digest", F.unhex(F.sha2("content", 256)))
    first_occurrence = F.min(F.struct("key", "start", "content")).alias("first")
    distinct_fragments = materialize(
        hot_fragments.groupBy("digest").agg(
            first_occurrence, F.count("*").alias("copies")
        )
    )
    hot_spans = hot_fragments.selectExpr(
        "digest", "key", "start", "start + length(content) AS end"
    )
    spans = spans.union(
        hot_spans.join(distinct_fragments.where("copies > 1"), "digest").select(
            spans.columns
        )
    )
    if anchor_length == length:
        # At this point, fragments with the same anchor can differ only in length, as runs of a single byte do.
        return spans.union(
            search_fragments(
                distinct_fragments.selectExpr(
                    "first.*", f"xxhash64(substr(first.content, 1, {length})) AS home"
                )
            )
        )
    return spans.union(
        _find_repeated_spans(
            distinct_fragments.select("first.*"),
            length,
            length - (length - anchor_length) // 4,
        )
    )


def _fragments_with_shared_anchors(
    segments: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return fragments that may contain a repeat, as segments with partition key ``home`` (null for hot anchors)."""
    schema = (
        "key bigint, start bigint, offset int, windows int, anchor bigint, weight int"
    )
    fragment_ranges = materialize(
        segments.mapInArrow(
            lambda batches: _split_at_anchors(batches, length, anchor_length), schema
        )
    )
    total_weight = F.sum("weight")
    bucket_id = F.xxhash64("key", "start", F.expr(f"offset DIV {_BUCKET_BYTES}"))
    partition_key = F.when(
        total_weight <= MAX_FRAGMENTS_PER_ANCHOR, F.min(bucket_id)
    ).alias("home")
    shared_anchors = materialize(
        fragment_ranges.groupBy("anchor")
        .agg(partition_key, total_weight.alias("total"))
        .where("total > 1")
        .drop("total")
    )

    def build_merge_condition(left: str, right: str) -> str:
        is_adjacent = f"{left}.offset + {left}.windows = {right}.offset AND {left}.windows < {length}"
        return f"(({is_adjacent} AND {left}.home = {right}.home) IS TRUE)"

    merge_sql = f"""zip_with(
        filter(cuts, (c, i) -> NOT {build_merge_condition("get(cuts, i - 1)", "c")}),
        filter(cuts, (c, i) -> NOT {build_merge_condition("c", "get(cuts, i + 1)")}),
        (a, z) -> struct(a.home, a.offset, z.offset + z.windows + {length - 1} - a.offset AS size)
    )"""
    sorted_ranges = F.sort_array(
        F.collect_list(F.struct("offset", "windows", "home"))
    ).alias("cuts")
    merged_ranges = (
        fragment_ranges.join(shared_anchors, "anchor")
        .groupBy("key", "start")
        .agg(sorted_ranges)
        .withColumn("cuts", F.expr(merge_sql))
    )
    fields = "c.home, start + c.offset AS start, substr(content, c.offset + 1, c.size) AS content"
    with_ranges = segments.join(
        materialize(merged_ranges).hint("shuffle_hash"), ["key", "start"]
    )
    return with_ranges.selectExpr(
        "key", f"inline(transform(cuts, c -> struct({fields})))"
    )


def _split_at_anchors(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield fragment ranges. A fragment that contains its anchor twice may match itself, so it gets weight 2."""
    hashes_per_window = length - anchor_length + 1
    half_window = hashes_per_window // 2 + 1
    for segments in (
        batch[row_slice]
        for batch in batches
        for row_slice in arrays.slice_by_bytes(batch["content"], 1 << 16)
    ):
        data, offsets = arrays.to_byte_buffer(segments["content"])
        hashes = arrays.rolling_hashes(
            (data + np.uint64(1)) * arrays.HASH_MULTIPLIER, anchor_length
        )
        minima = arrays.rolling_min(hashes, half_window)
        shifted_minima = minima[hashes_per_window - half_window :]
        anchors = np.minimum(minima[: len(shifted_minima)], shifted_minima)
        start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        boundaries = arrays.distinct(
            np.concatenate([arrays.run_offsets(anchors), offsets, start_limits])
        )
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < start_limits[rows]
        rows = rows[in_bounds]
        starts = boundaries[:-1][in_bounds]
        ends = boundaries[1:][in_bounds]
        # Every occurrence of an anchor is the minimum of the ``half_window`` hashes that start or end at its position.
        is_local_min = np.zeros(len(hashes), bool)
        is_local_min[: len(minima)] = hashes[: len(minima)] == minima
        is_local_min[half_window - 1 :] |= hashes[half_window - 1 :] == minima
        sorted_minima = np.sort(hashes[is_local_min])
        anchors = anchors[starts]
        weights = np.minimum(
            np.searchsorted(sorted_minima, anchors, "right")
            - np.searchsorted(sorted_minima, anchors),
            2,
        )
        # Split long runs of the same anchor so that no fragment has more than ``length`` windows.
        fragments_per_run = (ends - starts + length - 1) // length
        run_ids = np.repeat(np.arange(len(fragments_per_run)), fragments_per_run)
        starts = starts[run_ids] + length * arrays.concat_ranges(0, fragments_per_run)
        yield pa.record_batch(
            {
                "key": segments["key"].take(rows[run_ids]),
                "start": segments["start"].take(rows[run_ids]),
                "offset": (starts - offsets[rows[run_ids]]).astype(np.int32),
                "windows": np.minimum(ends[run_ids] - starts, length).astype(np.int32),
                "anchor": anchors[run_ids].view(np.int64),
                "weight": weights[run_ids].astype(np.int32),
            }
        )


def _search_partition(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Pack fragments sorted by ``home`` into shards without splitting a group, and search each shard."""
    for batch in arrays.rebatch_by_key(batches, "home"):
        content_ids = batch["content"].dictionary_encode().indices.to_numpy()
        is_first_occurrence = (
            np.diff(np.maximum.accumulate(content_ids), prepend=-1) > 0
        )
        group_offsets = arrays.run_offsets(batch["home"].to_numpy())
        group_sizes = np.add.reduceat(
            pc.binary_length(batch["content"]).to_numpy() * is_first_occurrence,
            group_offsets[:-1],
        )
        for group_slice in arrays.slice_by_weight(group_sizes, _SHARD_BYTES):
            yield _search_shard(
                batch[
                    group_offsets[group_slice.start] : group_offsets[group_slice.stop]
                ],
                length,
            )


def _search_shard(fragments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return all repeated spans in a shard. Duplicate fragments are indexed once and weighted by their count."""
    encoded = fragments["content"].dictionary_encode()
    content_ids, (data, offsets) = encoded.indices.to_numpy(), arrays.to_byte_buffer(
        encoded.dictionary
    )
    data = np.insert(data, offsets[1:], _SEPARATOR)
    offsets = offsets + np.arange(len(offsets))
    window_counts = np.diff(offsets) - length
    occurrences = np.zeros(len(data), np.int32)
    occurrences[arrays.concat_ranges(offsets[:-1], window_counts)] = np.repeat(
        np.bincount(content_ids), window_counts
    )

    suffixes = build_suffix_array(data)
    # Adjacent suffixes with a common prefix of at least ``length`` bytes form an LCP interval.
    interval_starts = np.flatnonzero(
        (build_plcp_array(data, suffixes) < length).take(suffixes)
    )
    interval_has_repeat = (
        np.add.reduceat(occurrences.take(suffixes), interval_starts) > 1
    )
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffixes] = np.repeat(
        interval_has_repeat, np.diff(interval_starts, append=len(data))
    )

    starts, stops = (
        np.flatnonzero(np.diff(is_repeated & (occurrences > 0), prepend=False))
        .reshape(-1, 2)
        .T
    )
    span_content_ids = np.searchsorted(offsets, starts, "right") - 1
    span_content_ids, starts, ends = merge_spans(
        span_content_ids,
        starts - offsets[span_content_ids],
        stops - offsets[span_content_ids] + length - 1,
    )
    span_counts = np.bincount(span_content_ids, minlength=len(window_counts))
    rows = np.repeat(np.arange(len(content_ids)), span_counts[content_ids])
    span_indices = arrays.concat_ranges(
        arrays.lengths_to_offsets(span_counts)[content_ids], span_counts[content_ids]
    )
    fragment_starts = fragments["start"].to_numpy()[rows]
    columns = [
        fragments["key"].take(rows),
        fragment_starts + starts[span_indices],
        fragment_starts + ends[span_indices],
    ]
    return pa.record_batch(columns, ["key", "start", "end"])


def _remove_byte_spans(
    contents: pa.Array, spans: pa.ListArray
) -> tuple[np.ndarray, pa.ListArray, pa.Array]:
    (data, offsets), (rows, starts, ends) = arrays.to_byte_buffer(
        contents
    ), merge_span_lists(spans)
    deduplicated = remove_spans(
        data, offsets, rows, offsets[rows] + starts, offsets[rows] + ends, pa.binary()
    )
    return (
        np.diff(offsets),
        to_span_lists(len(contents), rows, starts, ends),
        deduplicated,
    )
