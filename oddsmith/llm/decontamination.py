"""Benchmark contamination detection using approximate substring matching.

By the q-gram lemma, a text within k edits of a passage of m characters shares at least m + 1 - q(k + 1) q-grams
with it, all on k + 1 adjacent diagonals. Counting the shared q-grams in overlapping diagonal bands therefore
finds every candidate region, which is then verified by banded alignment. See Rasmussen, Stoye and Myers,
"Efficient q-gram filters for finding all epsilon-matches over a given length" (2006).
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.batches import to_list_array
from oddsmith.execution import prepare_lookup_table, materialize
from oddsmith.functions.columns import column
from oddsmith.llm.arrays import (
    to_code_points,
    distinct,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    slice_by_weight,
)
from oddsmith.llm.rows import PreservedColumns, make_text_udf, to_valid_utf8
from oddsmith.llm.words import is_space

_MAX_Q = 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# A q-gram hit is packed into one integer: the passage index from this bit up, and the diagonal in the low bits.
_PASSAGE_SHIFT = 40
_HITS_AT_ONCE = 1 << 21
_BANDS_PER_BATCH = 1 << 13
_PAD_CODE_POINT = np.uint32(0xFFFFFFFF)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    edit_rate: float = 0.1,
    passage_length: int = 80,
    min_length: int = 32,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Flag documents with benchmark text, adding ``contaminated``, ``n_passages``, ``min_edits`` and ``item_ids``.

    Matching is case-insensitive and collapses whitespace runs to one space. Each item is split evenly into as many
    passages of at least ``passage_length`` characters as fit. A passage matches if a substring of the document is
    within ``edit_rate`` insertions, deletions and substitutions per passage character. An item that matches as a
    whole within that rate is therefore always detected.

    If none of an item's passages match a document, the item still matches if any window of ``passage_length``
    characters does, at the same rate. It then counts as one passage, with the edit distance of its closest window.

    Null items are ignored, as are items shorter than ``min_length``, which could match clean documents by chance.
    Duplicate passages count once and report all their item ids; null ids are omitted. Null and empty documents are
    clean, and ``min_edits`` is null for clean documents.

    The benchmark is indexed and broadcast in blocks of about ``block_chars``, with one scan of ``docs`` per block.
    """
    if not 0 <= edit_rate < 0.5 or min(passage_length, min_length) < 1:
        raise ValueError(
            "The edit rate must be at least 0 and below 0.5, and the lengths must be positive."
        )
    items = benchmark.select(
        column(item_id).cast("bigint").alias("id"),
        to_valid_utf8(item_text).alias("text"),
    )
    num_blocks = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 1) / block_chars
    )

    def search_block(block: int) -> Column:
        block_items = (
            items.where(F.pmod(F.xxhash64("text"), F.lit(num_blocks)) == block)
            .dropna(subset="text")
            .toArrow()
        )
        index = _QGramIndex.of(
            _deduplicate_items(block_items, min_length), passage_length, edit_rate
        )
        broadcast_index = docs.sparkSession.sparkContext.broadcast(tuple(index))
        schema = "matches array<struct<edits: int, item_ids: array<bigint>>>"
        return make_text_udf(
            lambda texts: [_QGramIndex(*broadcast_index.value).search(texts)],
            schema,
            1 << 20,
        )("text")["matches"]

    preserved = PreservedColumns(docs, text=to_valid_utf8(text))
    matches_df = preserved.rows.withColumn("matches", search_block(0))
    if num_blocks > 1:
        matches_df = _add_remaining_matches(
            matches_df, preserved.rows, map(search_block, range(1, num_blocks))
        )
    output_columns = {
        "contaminated": F.size("matches") > 0,
        "n_passages": F.size("matches"),
        "min_edits": F.array_min("matches.edits"),
        "item_ids": F.array_sort(F.array_distinct(F.flatten("matches.item_ids"))),
    }
    return preserved.restore(matches_df, output_columns)


def _add_remaining_matches(
    matches_df: DataFrame, texts: DataFrame, search_exprs: Iterable[Column]
) -> DataFrame:
    """Append the few matches from the remaining blocks, searching sequentially so a task holds at most one index."""
    digest = F.sha2("text", 256).alias("digest")
    block_results = (texts.select(digest, expr.alias("more")) for expr in search_exprs)
    block_matches = [
        materialize(df.where("size(more) > 0").distinct()) for df in block_results
    ]
    merged = (
        reduce(DataFrame.union, block_matches)
        .groupBy("digest")
        .agg(F.flatten(F.collect_list("more")).alias("more"))
    )
    joined = matches_df.select("*", digest).join(
        prepare_lookup_table(merged), "digest", "left"
    )
    return joined.withColumn(
        "matches", F.concat("matches", F.coalesce("more", F.array()))
    )


def _normalize_texts(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, collapse whitespace runs to one space, and return the code points and offsets."""
    code_points, offsets = to_code_points(pc.utf8_lower(texts))
    space_mask = is_space(code_points)
    drop_mask = np.zeros(len(code_points) + 1, bool)
    drop_mask[1:-1] = space_mask[1:] & space_mask[:-1]
    drop_mask[offsets] = False
    drop_indices = np.flatnonzero(drop_mask)
    code_points = np.maximum(code_points, space_mask.view(np.uint8) * np.uint8(32))
    return np.delete(code_points, drop_indices), offsets - np.searchsorted(
        drop_indices, offsets
    )


def _deduplicate_items(items: pa.Table, min_length: int) -> dict[str, set[int]]:
    """Map each distinct normalized text of at least ``min_length`` characters to its item ids."""
    code_points, offsets = _normalize_texts(items["text"])
    concatenated = code_points.tobytes().decode("utf-32-le")
    ids_by_text = defaultdict(set)
    for item_id, start, stop in zip(items["id"].to_pylist(), offsets, offsets[1:]):
        if len(text := concatenated[start:stop].strip(" ")) >= min_length:
            ids_by_text[text] |= {item_id} - {None}
    return ids_by_text


def _extract_passages(
    items: Iterable[str], passage_length: int
) -> dict[tuple[str, bool], set[int]]:
    """Map each distinct passage ``(text, True)`` and chunk ``(text, False)`` to the indices of its source items.

    An item's chunks overlap so that every sliding window is fully contained in one of them.
    """
    passages = defaultdict(set)
    for item_index, text in enumerate(items):
        num_parts = max(1, len(text) // passage_length)
        for part in range(num_parts):
            passages[
                text[
                    len(text) * part // num_parts : len(text) * (part + 1) // num_parts
                ],
                True,
            ].add(item_index)
        for start in range(0, len(text) - passage_length + 1, passage_length):
            passages[text[start : start + 2 * passage_length - 1], False].add(
                item_index
            )
    return passages


def _hash_qgrams(code_points: np.ndarray, q: int, bits: int) -> np.ndarray:
    """Return each q-gram's hash table slot. Collisions only inflate band counts, so they cause no false negatives."""
    hashes = code_points * _HASH_MULTIPLIER
    gram_length = 1
    while gram_length < q:
        step = min(gram_length, q - gram_length)
        hashes = ((hashes[:-step] ^ hashes[:-step] >> 15) * _HASH_MULTIPLIER) + hashes[
            step:
        ]
        gram_length += step
    return (hashes >> (32 - bits)).astype(np.intp)


class _QGramIndex(NamedTuple):
    """An inverted index from q-gram hash slots to positions in a block of passages.

    Entries with ``whole`` set must match in full. The rest are chunks, where any ``window``-length substring may match.
    """

    characters: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray
    whole: np.ndarray
    window: int
    holders: list[set[int]]
    item_ids: list[set[int]]
    q: int
    bits: int
    slot_used: np.ndarray
    slot_offsets: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, items: dict[str, set[int]], window: int, edit_rate: float) -> Self:
        passages = _extract_passages(items, window)
        code_points, offsets = to_code_points(
            pa.array([text for text, _ in passages], pa.string())
        )
        lengths = np.diff(offsets)
        is_whole = np.array([is_whole for _, is_whole in passages], bool)
        match_lengths = np.where(is_whole, lengths, window)
        max_edits = np.floor(match_lengths * edit_rate + 1e-9).astype(np.int64)
        # Use the largest q for which the lemma guarantees at least one shared q-gram for every passage.
        q = int((match_lengths // (max_edits + 1)).min(initial=_MAX_Q))
        characters = np.zeros((len(lengths), lengths.max(initial=0)), np.uint32)
        characters[offsets_to_parent_indices(offsets), concat_ranges(0, lengths)] = (
            code_points
        )
        bits = min(len(code_points).bit_length() + 4, 23)
        qgram_counts = lengths - q + 1
        slots = _hash_qgrams(code_points, q, bits)[
            concat_ranges(offsets[:-1], qgram_counts)
        ]
        # A posting plus a text position gives a hit. Offsetting by the maximum passage length keeps diagonals positive.
        postings = (
            (
                offsets_to_parent_indices(lengths_to_offsets(qgram_counts))
                << _PASSAGE_SHIFT
            )
            + characters.shape[1]
            - concat_ranges(0, qgram_counts)
        )
        slot_sizes = np.bincount(slots, minlength=1 << bits)
        passage_items = list(passages.values())
        item_ids = list(items.values())
        hash_table = (
            slot_sizes > 0,
            lengths_to_offsets(slot_sizes).astype(np.int32),
            postings[np.argsort(slots)],
        )
        return cls(
            characters,
            lengths,
            max_edits,
            is_whole,
            window,
            passage_items,
            item_ids,
            q,
            bits,
            *hash_table,
        )

    @property
    def stride_bits(self) -> int:
        """Log2 of the band stride. It exceeds every edit budget and bands span two strides, so any match fits a band."""
        return int(self.budgets.max(initial=0)).bit_length()

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return, for each text, the edit distance and item ids of every passage match and fallback window match."""
        code_points, offsets = _normalize_texts(texts)
        min_passage_edits: dict[tuple[int, int], int] = {}
        min_window_edits: dict[tuple[int, int], int] = {}
        matched_items: dict[int, set[int]] = defaultdict(set)
        for bands in self._promising_bands(code_points):
            is_whole = self.whole[bands >> _PASSAGE_SHIFT]
            for doc, passage, edits in zip(
                *self._verify(bands[is_whole], code_points, offsets)
            ):
                min_passage_edits[doc, passage] = min(
                    edits, min_passage_edits.get((doc, passage), edits)
                )
                matched_items[doc] |= self.holders[passage]
            for doc, chunk, edits in self._verify_windows(
                bands[~is_whole], code_points, offsets, matched_items
            ):
                for item in self.holders[chunk]:
                    min_window_edits[doc, item] = min(
                        edits, min_window_edits.get((doc, item), edits)
                    )
        matches = [
            (doc, edits, self.holders[passage])
            for (doc, passage), edits in min_passage_edits.items()
        ]
        matches += [
            (doc, edits, {item})
            for (doc, item), edits in min_window_edits.items()
            if item not in matched_items[doc]
        ]
        matches.sort(key=lambda match: match[0])
        docs, edits = (
            np.array([match[:2] for match in matches], np.int32).reshape(-1, 2).T
        )
        ids = [
            [item_id for item in items for item_id in self.item_ids[item]]
            for _, _, items in matches
        ]
        match_structs = pa.StructArray.from_arrays(
            [edits, pa.array(ids, pa.list_(pa.int64()))], ["edits", "item_ids"]
        )
        return to_list_array(match_structs, np.bincount(docs, minlength=len(texts)))

    def _promising_bands(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of candidate bands that meet the q-gram lemma threshold, each as its packed lower bound."""
        slots = _hash_qgrams(code_points, self.q, self.bits)
        positions = np.flatnonzero(self.slot_used.take(slots))
        slots = slots.take(positions)
        slot_starts = self.slot_offsets.take(slots)
        slot_sizes = self.slot_offsets[1:].take(slots) - slot_starts
        match_lengths = np.where(self.whole, self.lengths, self.window)
        min_hits = match_lengths + 1 - self.q * (self.budgets + 1)
        shift = self.stride_bits
        for batch in slice_by_weight(slot_sizes, _HITS_AT_ONCE):
            # Overlap batches by the extent of a band so that each band is fully counted in at least one batch.
            overlap_end = (
                positions[batch.stop - 1] + self.characters.shape[1] + (2 << shift)
            )
            batch = slice(batch.start, np.searchsorted(positions, overlap_end))
            hits = self.postings.take(
                concat_ranges(slot_starts[batch], slot_sizes[batch])
            ) + np.repeat(positions[batch], slot_sizes[batch])
            strides = np.sort(hits) >> shift
            lookahead = strides[min_hits.min() - 1 :]
            bands = distinct(
                strides[: len(lookahead)][lookahead - strides[: len(lookahead)] <= 1]
            )
            hit_counts = np.searchsorted(strides, bands + 2) - np.searchsorted(
                strides, bands
            )
            bands = (
                bands[hit_counts >= min_hits[bands >> (_PASSAGE_SHIFT - shift)]]
                << shift
            )
            yield from (
                bands[start : start + _BANDS_PER_BATCH]
                for start in range(0, len(bands), _BANDS_PER_BATCH)
            )

    def _regions(
        self,
        bands: np.ndarray,
        code_points: np.ndarray,
        offsets: np.ndarray,
        margin: int = 0,
    ) -> tuple:
        """Return the document index, passage index and text region (a matrix column) of each band/document overlap."""
        passages = bands >> _PASSAGE_SHIFT
        max_length = self.characters.shape[1]
        starts = bands - (passages << _PASSAGE_SHIFT) - max_length - margin
        band_width = (2 << self.stride_bits) + 2 * margin
        first_doc, last_doc = np.searchsorted(
            offsets[1:-1],
            [starts, starts + band_width + self.lengths[passages]],
            "right",
        )
        docs = concat_ranges(first_doc, last_doc - first_doc + 1)
        passages, starts = np.repeat(
            [passages, starts], last_doc - first_doc + 1, axis=1
        )
        positions = starts + np.arange(max_length + band_width)[:, None]
        in_bounds = (positions >= offsets[docs]) & (positions < offsets[docs + 1])
        return (
            docs,
            passages,
            np.where(
                in_bounds, code_points.take(positions, mode="clip"), _PAD_CODE_POINT
            ),
        )

    def _verify(
        self, bands: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[list, list, list]:
        """Verify candidate bands by alignment and return the matching documents, passages and edit distances."""
        docs, passages, regions = self._regions(
            bands, code_points, offsets, self.budgets.max()
        )
        edits = _banded_edit_distances(
            self.characters[passages].T,
            self.lengths[passages],
            self.budgets[passages],
            regions,
        )
        is_match = edits <= self.budgets[passages]
        return (
            docs[is_match].tolist(),
            passages[is_match].tolist(),
            edits[is_match].tolist(),
        )

    def _verify_windows(
        self,
        bands: np.ndarray,
        code_points: np.ndarray,
        offsets: np.ndarray,
        matched_items: dict[int, set[int]],
    ) -> Iterator[tuple[int, int, int]]:
        """Like ``_verify``, for each window of a band's chunk. Skip chunks whose items all already match the document."""
        docs, chunks, regions = self._regions(bands, code_points, offsets)
        pairs = zip(docs.tolist(), chunks.tolist())
        pending = np.flatnonzero(
            [not self.holders[chunk] <= matched_items[doc] for doc, chunk in pairs]
        )
        if not len(pending):
            return
        docs = docs[pending]
        chunks = chunks[pending]
        regions = regions.take(pending, axis=1)
        patterns = np.ascontiguousarray(self.characters[chunks].T)
        max_edits = self.budgets[chunks]
        window_starts, window_cols = _find_candidate_windows(
            patterns, self.lengths[chunks], max_edits, regions, self.window
        )
        for i in range(0, len(window_starts), _BANDS_PER_BATCH):
            starts = window_starts[i : i + _BANDS_PER_BATCH]
            cols = window_cols[i : i + _BANDS_PER_BATCH]
            rows = (
                starts + np.arange(self.window + len(regions) - len(patterns))[:, None]
            )
            lengths = np.full(len(cols), self.window)
            edits = _banded_edit_distances(
                patterns[rows[: self.window], cols],
                lengths,
                max_edits[cols],
                regions[rows, cols],
            )
            is_match = edits <= max_edits[cols]
            yield from zip(
                docs[cols[is_match]].tolist(),
                chunks[cols[is_match]].tolist(),
                edits[is_match].tolist(),
            )


def _find_candidate_windows(
    patterns: np.ndarray,
    lengths: np.ndarray,
    max_edits: np.ndarray,
    regions: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start row and the column of each window in ``patterns`` that passes a local alignment filter.

    Each character scores 1 and each edit costs 2, so a matching window scores at least ``window - 2 * max_edits``.
    """
    band_width = len(regions) - len(patterns)
    scores = np.zeros((band_width, len(lengths)), np.min_scalar_type(-2 * len(regions)))
    best_scores = np.zeros(patterns.shape, scores.dtype)
    for row, characters in enumerate(patterns):
        prev_scores = scores
        scores = scores + (
            (regions[row : row + band_width] == characters).view(np.int8) * 2 - 1
        )
        np.maximum(scores[:-1], prev_scores[1:] - 1, out=scores[:-1])
        np.maximum(scores, 0, out=scores)
        for gap in (1 << bit for bit in range((band_width - 1).bit_length())):
            np.maximum(scores[gap:], scores[:-gap] - 2 * gap, out=scores[gap:])
        best_scores[row] = scores.max(axis=0)
    is_candidate = (best_scores >= window - 2 * max_edits) & (
        np.arange(len(patterns))[:, None] < lengths
    )
    return np.nonzero(is_candidate[window - 1 :])


def _banded_edit_distances(
    patterns: np.ndarray,
    lengths: np.ndarray,
    max_edits: np.ndarray,
    regions: np.ndarray,
):
    """Return the minimum edit distance from each ``patterns`` column to a substring of the same ``regions`` column.

    The band width is the number of extra rows in ``regions``. An alignment stops early once it exceeds ``max_edits``.
    """
    band_width = len(regions) - len(patterns)
    band_offsets = np.arange(band_width, dtype=np.int32)[:, None]
    distances = max_edits + 1
    active = np.arange(len(lengths))
    costs = np.zeros((band_width, len(lengths)), np.int32)
    for row, characters in enumerate(patterns):
        next_costs = costs + (
            regions[row : row + band_width, active] != characters[active]
        )
        np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
        costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
        min_costs = costs.min(axis=0)
        is_complete = lengths[active] == row + 1
        distances[active[is_complete]] = min_costs[is_complete]
        still_active = ~is_complete & (min_costs <= max_edits[active])
        active = active[still_active]
        costs = costs[:, still_active]
        if not len(active):
            break
    return distances
