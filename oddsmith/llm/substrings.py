"""Remove exact word-level repeats of earlier text, using fixed-size blocks as anchors.

Each text is split into blocks of half a window, so every window contains a complete block. The blocks are indexed,
and the index is probed with the block-length n-gram at every word position. When a window repeats, every later
occurrence therefore hits the block in the first one. Hits are extended word by word in both directions, up to the
extent of the neighbouring blocks, and the extensions of consecutive hits merge into maximal repeats.

Hashes are only used to find and partition the hits; extension compares the actual words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.execution import core_count, materialize_with_cleanup, materialize
from oddsmith.functions.columns import column
from oddsmith.llm import arrays
from oddsmith.llm.rows import KeyedTable, make_text_udf
from oddsmith.llm.spans import (
    SPANS_TYPE,
    remove_spans,
    merge_span_lists,
    merge_spans,
    group_spans_by_key,
    to_span_lists,
)
from oddsmith.llm.words import WordSpans

# Target size of a shard of texts. The index has as many partitions as there are shards.
SHARD_BYTES = 1 << 22
# A block with more hits than this is a hot key. Its hits are partitioned by full-window hash to reduce skew.
MAX_HITS_PER_BLOCK = 256
_HITS_AT_ONCE = 1 << 14
_PACKET_SCHEMA = "part bigint, shard bigint, blocks binary, probes binary, n binary"
_REPLY_SCHEMA = "shard bigint, anchor bigint, crowded boolean"
# A hit holds the ``words`` of text ``key`` starting at word ``start``; the first ``lead`` words precede the block.
# A row with null ``words`` is a resolved span ending at word ``end`` (exclusive).
_HIT_SCHEMA = (
    "route bigint, key bigint, start bigint, end bigint, lead bigint, words binary"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove repeated passages, and add ``n_words`` and the maximal removed ``spans`` as half-open word ranges.

    Words are split on ASCII whitespace. A word is removed if it is part of ``window`` consecutive words that also
    occur earlier, either in an earlier row or in the same text. The first occurrence is kept, and windows are matched
    against the original input. Whitespace after a removed word is also removed. Null texts stay null and have no words.
    """
    if window < 1:
        raise ValueError("The window must have at least one word.")
    keyed = KeyedTable(docs, id_column, column(text).cast("string"))
    repeated_spans = materialize_with_cleanup(
        docs.sparkSession,
        lambda: group_spans_by_key(_find_repeated_spans(keyed.rows, window)),
    )
    remove_spans_udf = make_text_udf(
        _remove_word_spans, f"kept string, n_words bigint, spans {SPANS_TYPE}"
    )
    return keyed.restore_with_fields(
        keyed.joined_with(repeated_spans),
        remove_spans_udf("content", "spans"),
        kept=text,
    )


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return word spans (``key``, ``start``, ``end``) covering every window that has an earlier occurrence."""
    total_bytes = texts.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    num_shards = max(
        math.ceil(total_bytes / SHARD_BYTES), core_count(texts.sparkSession)
    )
    index = _AnchorIndex(window, num_shards, MAX_HITS_PER_BLOCK)
    by_shard = texts.select(
        F.pmod(F.xxhash64("key"), F.lit(num_shards)).alias("shard"), "key", "content"
    ).groupBy("shard")
    requests = by_shard.applyInArrow(lambda shard: index.pack(shard), _PACKET_SCHEMA)
    probe_results = materialize(
        requests.groupBy("part").applyInArrow(
            lambda partition: index.probe(partition), _REPLY_SCHEMA
        )
    )
    cogrouped = by_shard.cogroup(probe_results.groupBy("shard"))
    hits_and_spans = materialize(
        cogrouped.applyInArrow(
            lambda shard, results: index.gather(shard, results), _HIT_SCHEMA
        )
    )
    hits = hits_and_spans.where("words IS NOT NULL").repartition("route")
    hits = hits.sortWithinPartitions("route", "key", F.col("start") + F.col("lead"))
    extended = hits.mapInArrow(
        index.extend_sorted, "key bigint, start bigint, end bigint"
    )
    return extended.union(
        hits_and_spans.where("words IS NULL").select(extended.columns)
    )


@dataclass(frozen=True)
class _AnchorIndex:
    """Executor-side steps of the search. An anchor packs an index partition ID and a 32-bit fingerprint."""

    window: int
    parts: int
    max_hits: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def pack(self, shard: pa.Table) -> pa.Table:
        """Serialize a shard's distinct blocks, distinct probes and probe counts into one row per index partition."""
        blocks, probes = [], []
        for row_slice in arrays.slice_by_bytes(shard["content"]):
            words = WordSpans.of(shard["content"][row_slice])
            _, positions, anchors = self._rolling(words)
            blocks.append(anchors[positions % self.block == 0])
            probes.append(anchors)
        blocks = arrays.distinct(np.concatenate(blocks))
        probes = np.sort(np.concatenate(probes))
        runs = arrays.run_offsets(probes)
        probes = probes[runs[:-1]]
        counts = np.minimum(np.diff(runs), self.max_hits + 1)
        partition_ids = arrays.distinct(probes >> 32)

        def split_by_partition(anchors: np.ndarray, values: np.ndarray) -> pa.Array:
            offsets = np.append(
                np.searchsorted(anchors, partition_ids << 32), len(anchors)
            )
            return arrays.from_byte_buffer(
                values.view(np.uint8), offsets * values.itemsize, pa.binary()
            )

        return pa.table(
            {
                "part": partition_ids,
                "shard": np.full(len(partition_ids), shard["shard"][0].as_py()),
                "blocks": split_by_partition(blocks, blocks.astype(np.uint32)),
                "probes": split_by_partition(probes, probes.astype(np.uint32)),
                "n": split_by_partition(probes, counts.astype(np.uint16)),
            }
        )

    def probe(self, requests: pa.Table) -> pa.Table:
        """Return each shard's probes that hit a block in one index partition, excluding pure self-matches."""
        (data, offsets), counts = arrays.to_byte_buffer(
            requests["probes"]
        ), arrays.to_byte_buffer(requests["n"])[0].view(np.uint16)
        probes = data.view(np.uint32)
        index = arrays.distinct(
            arrays.to_byte_buffer(requests["blocks"])[0].view(np.uint32)
        )
        entries = pd.Index(index).get_indexer(probes)
        hits = np.flatnonzero(entries >= 0)
        totals = np.bincount(entries[hits], counts[hits])[entries[hits]]
        hits = hits[totals > 1]
        totals = totals[totals > 1]
        request_rows = np.searchsorted(offsets, hits * probes.itemsize, "right") - 1
        anchors = requests["part"].to_numpy()[request_rows] << 32 | probes[hits]
        return pa.table(
            {
                "shard": requests["shard"].take(request_rows),
                "anchor": anchors,
                "crowded": totals > self.max_hits,
            }
        )

    def gather(self, shard: pa.Table, probe_results: pa.Table) -> pa.Table:
        """Extend hits locally within a shard, and return the resolved spans and the unresolved hits."""
        shard, matched_anchors = shard.sort_by("key"), pd.Index(
            probe_results["anchor"].to_numpy()
        )
        crowded = np.asarray(probe_results["crowded"], bool)
        slices = arrays.slice_by_bytes(shard["content"], 1 << 20)
        return pa.concat_tables(
            table
            for row_slice in slices
            for table in self._gather_slice(shard[row_slice], matched_anchors, crowded)
        )

    def extend_sorted(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Extend hits sorted by routing key and position.

        A batch's last routing key may continue in the next batch, so its hits with a first occurrence are carried over.
        """
        carryover: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            hits = pa.concat_batches([*carryover, batch])
            words = WordSpans.of(hits["words"])
            routing_keys, starts, left_lengths = (
                hits[name].to_numpy() for name in ("route", "start", "lead")
            )
            is_complete, is_repeated = self._extend(
                routing_keys,
                words,
                words.offsets[:-1] + left_lengths,
                left_lengths,
                words.counts() - left_lengths,
            )
            carryover = [
                hits.filter(
                    (routing_keys == routing_keys[-1])
                    & (is_complete & ~is_repeated).any(axis=1)
                )
            ]
            hit_indices, shifts = np.nonzero(is_repeated)
            rows, keys = pd.factorize(hits["key"].to_numpy()[hit_indices])
            starts = (starts + left_lengths)[hit_indices] - shifts
            rows, starts, ends = merge_spans(rows, starts, starts + self.window)
            yield pa.record_batch({"key": keys[rows], "start": starts, "end": ends})

    def _rolling(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word index, position within its text and anchor of each text's block-length n-grams."""
        counts = np.maximum(words.counts() - self.block + 1, 0) * (
            words.counts() >= self.window
        )
        positions = arrays.concat_ranges(0, counts)
        ngram_starts = positions + np.repeat(words.offsets[:-1], counts)
        hashes = arrays.mix64(
            arrays.rolling_hashes(words.hashes(), self.block).take(ngram_starts)
        )
        return (
            ngram_starts,
            positions,
            (hashes % np.uint64(self.parts << 32)).view(np.int64),
        )

    def _gather_slice(
        self, texts: pa.Table, matched_anchors: pd.Index, crowded: np.ndarray
    ) -> Iterator[pa.Table]:
        words = WordSpans.of(texts["content"])
        keys = texts["key"].to_numpy()
        word_rows = arrays.offsets_to_parent_indices(words.offsets)
        window_hashes = arrays.rolling_hashes(words.hashes(), self.window)

        def build_hit_table(
            routing_keys: np.ndarray,
            starts: np.ndarray,
            ends: np.ndarray,
            left_lengths: np.ndarray | None,
        ) -> pa.Table:
            """Build hits for the word ranges ``[starts, ends)``, or resolved spans if ``left_lengths`` is None."""
            text_offsets = words.offsets[word_rows[starts]]
            content = pa.nulls(len(starts), pa.binary())
            if left_lengths is not None:
                content = _extract_word_ranges(words, starts, ends)
            columns = (
                routing_keys,
                keys[word_rows[starts]],
                starts - text_offsets,
                ends - text_offsets,
                routing_keys if left_lengths is None else left_lengths,
            )
            return pa.table(
                [*columns, content], ["route", "key", "start", "end", "lead", "words"]
            )

        ngram_starts, positions, anchors = self._rolling(words)
        entries = matched_anchors.get_indexer(anchors)
        hits = np.flatnonzero(entries >= 0)
        for chunk in np.array_split(hits, len(hits) // _HITS_AT_ONCE + 1):
            block_starts, routing_keys, is_hot = (
                ngram_starts[chunk],
                anchors[chunk],
                crowded[entries[chunk]],
            )
            left_lengths = np.minimum(positions[chunk], self.block - 1)
            right_lengths = np.minimum(
                words.offsets[word_rows[block_starts] + 1] - block_starts, self.window
            )
            is_complete, is_repeated = self._extend(
                routing_keys, words, block_starts, left_lengths, right_lengths
            )
            window_starts = block_starts[:, None] - np.arange(self.block)
            is_unresolved = is_complete & ~is_repeated
            _, starts, ends = merge_spans(
                word_rows[window_starts[is_repeated]],
                window_starts[is_repeated],
                window_starts[is_repeated] + self.window,
            )
            yield build_hit_table(np.zeros_like(starts), starts, ends, None)
            use_anchor = is_unresolved.any(axis=1) & ~is_hot
            yield build_hit_table(
                routing_keys[use_anchor],
                (block_starts - left_lengths)[use_anchor],
                (block_starts + right_lengths)[use_anchor],
                left_lengths[use_anchor],
            )
            hot_starts = arrays.distinct(window_starts[is_unresolved & is_hot[:, None]])
            yield build_hit_table(
                window_hashes[hot_starts].view(np.int64),
                hot_starts,
                hot_starts + self.window,
                np.zeros_like(hot_starts),
            )

    def _extend(
        self,
        routing_keys: np.ndarray,
        words: WordSpans,
        block_starts: np.ndarray,
        left_lengths: np.ndarray,
        right_lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each hit against all earlier hits with the same routing key at once.

        A hit's block starts at word ``block_starts``, with ``left_lengths`` words before that position and
        ``right_lengths`` words from it onward. Hits stay in the same equivalence class while their words match.
        Returns two masks whose entry [i, n] indicates whether hit i has a complete window starting n words before
        its block, and whether an earlier hit matches that window.
        """
        relative_positions = np.arange(1 - self.block, self.window)[:, None]
        in_bounds = (relative_positions >= -left_lengths) & (
            relative_positions < right_lengths
        )
        codes, word_indices = pd.factorize(
            (block_starts + relative_positions)[in_bounds]
        )
        token_ids = np.zeros(in_bounds.shape, np.int64)
        token_ids[in_bounds] = (
            _extract_word_ranges(words, word_indices, word_indices + 1)
            .dictionary_encode()
            .indices.to_numpy()[codes]
            + 1
        )

        def refine_classes(token_rows: np.ndarray) -> list[np.ndarray]:
            classes = [pd.factorize(routing_keys)[0]]
            for next_tokens in token_rows:
                classes.append(pd.factorize(classes[-1] << 32 | next_tokens)[0])
            return classes

        left_classes = refine_classes(token_ids[: self.block - 1][::-1])
        right_classes = refine_classes(token_ids[self.block - 1 :])
        shifts = np.arange(self.block)
        is_complete = (shifts <= left_lengths[:, None]) & (
            self.window - shifts <= right_lengths[:, None]
        )
        duplicate_masks = [
            pd.Index(
                left_classes[n] << 32 | right_classes[self.window - n]
            ).duplicated()
            for n in shifts
        ]
        return is_complete, is_complete & np.stack(duplicate_masks, axis=1)


def _extract_word_ranges(
    words: WordSpans, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the bytes of each word range ``[starts, ends)``, without trailing whitespace."""
    sizes = words.ends[ends - 1] - words.starts[starts]
    data = words.data.take(arrays.concat_ranges(words.starts[starts], sizes))
    return arrays.from_byte_buffer(data, arrays.lengths_to_offsets(sizes), pa.binary())


def _remove_word_spans(
    texts: pa.Array, spans: pa.ListArray
) -> tuple[pa.Array, np.ndarray, pa.ListArray]:
    words, (_, offsets), (rows, starts, ends) = (
        WordSpans.of(texts),
        arrays.to_byte_buffer(texts),
        merge_span_lists(spans),
    )
    word_byte_offsets = np.append(words.starts, len(words.data))
    byte_ends = np.minimum(
        word_byte_offsets[words.offsets[rows] + ends], offsets[rows + 1]
    )
    deduplicated = remove_spans(
        words.data,
        offsets,
        rows,
        word_byte_offsets[words.offsets[rows] + starts],
        byte_ends,
        pa.string(),
    )
    return (
        pc.if_else(texts.is_valid(), deduplicated, None),
        words.counts(),
        to_span_lists(len(texts), rows, starts, ends),
    )
