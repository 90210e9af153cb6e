"""In-memory suffix array (SA-IS) and permuted longest-common-prefix (PLCP) array construction for one text shard.

See Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting" (2009), and Kärkkäinen,
Manzini and Puglisi, "Permuted longest-common-prefix array" (2009).
"""

import numpy as np

from oddsmith.llm.arrays import uint64_windows, lengths_to_offsets, concat_ranges

_EMPTY = -1
_MIN_LOOKAHEAD = 512


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes of a sequence of small non-negative integers."""
    if not len(symbols):
        return np.zeros(0, np.int64)
    return _sort_suffixes(np.append(symbols.astype(np.int32) + 1, np.int32(0)))[1:]


def build_plcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, the common prefix length in bytes of each suffix and its lexicographic predecessor.

    If both are preceded by the same byte, the value is reducible: one less than at the previous position. Only
    irreducible values are computed by direct comparison, eight bytes at a time.
    """
    size, positions = len(data), np.arange(len(data))
    prev_suffix = np.full(size, size)
    prev_suffix[suffix_array[1:]] = suffix_array[:-1]
    prev_byte = np.concatenate([[-1], data[:-1], [-2]], dtype=np.int16)
    starts = np.flatnonzero(prev_byte[:size] != prev_byte.take(prev_suffix))
    windows = uint64_windows(data)
    ends = np.zeros(size, np.int64)
    left, right = starts, prev_suffix.take(starts)
    while len(starts):
        diff_bits = windows[left] ^ windows[right]
        matched_bytes = np.minimum(
            np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3,
            size - np.maximum(left, right),
        )
        ends[starts] = left + matched_bytes
        active = np.flatnonzero(matched_bytes == 8)
        starts = starts.take(active)
        left = left.take(active) + 8
        right = right.take(active) + 8
    return np.maximum.accumulate(ends) - positions


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of a text terminated by a unique 0 sentinel."""
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    sorter = _InducedSorter(text, is_s_type)
    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    lms_indices = np.full(len(text), _EMPTY, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_by_symbol = (
        np.sort(text.take(lms_positions).astype(np.int64) << 32 | lms_positions)
        & 0xFFFFFFFF
    )
    lms_order = lms_indices.take(sorter.induce(lms_by_symbol))
    lms_order = lms_order.take(np.flatnonzero(lms_order != _EMPTY)).astype(np.int64)
    ranks = _rank_lms_substrings(text, lms_positions, lms_order)
    if ranks.max() < len(ranks) - 1:
        lms_order = _sort_suffixes(ranks)
    return sorter.induce(lms_positions.take(lms_order))


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). A run of equal symbols takes its last symbol's type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat((text[:-1] < text[1:]).take(run_ends), np.diff(run_ends, prepend=-1)),
        True,
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return, in text order, the dense rank of each LMS substring (one LMS position through the next)."""
    starts = lms_positions.take(lms_order)
    lengths = np.diff(lms_positions, append=lms_positions[-1]).take(lms_order) + 1
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    sizes = lengths.take(same_length)
    positions = concat_ranges(starts.take(same_length), sizes)
    mismatches = text.take(positions) != text.take(
        positions + np.repeat(np.diff(starts).take(same_length), sizes)
    )
    is_new = np.ones(len(lms_order), bool)
    is_new[same_length + 1] = np.logical_or.reduceat(
        mismatches, lengths_to_offsets(sizes)[:-1]
    )
    ranks = np.empty(len(lms_order), np.int32)
    ranks[lms_order] = np.cumsum(is_new) - 1
    return ranks


class _InducedSorter:
    """Induces the order of all suffixes from the order of the LMS suffixes in two scans."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self._text = text
        # Each symbol's bucket holds its L-type (larger) suffixes followed by its S-type (smaller) suffixes.
        sub_bucket_sizes = np.bincount(
            2 * text + is_s_type, minlength=2 * text.max() + 2
        )
        self._bounds = lengths_to_offsets(sub_bucket_sizes)[::2]
        self._smaller_slots = np.repeat(
            np.arange(len(sub_bucket_sizes)) % 2 == 1, sub_bucket_sizes
        )
        # For suffix i, store the bucket of suffix i - 1 if it has the type being induced, otherwise _EMPTY.
        self._larger_before = np.append(np.int32(_EMPTY), (text + 1) * ~is_s_type - 1)
        self._smaller_before = np.append(np.int32(_EMPTY), (text + 1) * is_s_type - 1)

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """Induce from ``seeds``, which must be sorted by first symbol. Position 0 induces nothing and pads unused slots."""
        suffix_array = self._smaller_slots.astype(np.int64) - 1
        symbols = self._text.take(seeds)
        cumulative_counts = np.cumsum(
            np.bincount(symbols, minlength=len(self._bounds) - 1)
        )
        suffix_array[
            (self._bounds[1:] - cumulative_counts).take(symbols) + np.arange(len(seeds))
        ] = seeds
        _scan(suffix_array, self._larger_before, self._bounds[:-1].copy())
        np.putmask(suffix_array[1:], self._smaller_slots[1:], _EMPTY)
        reversed_array = suffix_array[::-1].copy()
        _scan(
            reversed_array, self._smaller_before, len(suffix_array) - self._bounds[1:]
        )
        return reversed_array[::-1].copy()


def _scan(
    suffix_array: np.ndarray, predecessor_buckets: np.ndarray, cursors: np.ndarray
) -> None:
    """Scan ``suffix_array`` in place, writing each suffix's predecessor at the cursor of the predecessor's bucket.

    Suffixes up to the next empty slot are independent, so they are processed as one vectorized batch.
    """
    position = 0
    lookahead = _MIN_LOOKAHEAD
    indices = np.arange(len(suffix_array))
    while position < len(suffix_array):
        batch = suffix_array[position : position + lookahead]
        if batch[first_empty := batch.argmin()] == _EMPTY:
            batch = batch[:first_empty]
        position = position + len(batch)
        lookahead = max(_MIN_LOOKAHEAD, 4 * len(batch))
        buckets = predecessor_buckets.take(batch)
        (inducing,) = (buckets != _EMPTY).nonzero()
        sort_keys = buckets.take(inducing).astype(np.int64) << 32 | inducing
        sort_keys.sort()
        buckets = sort_keys >> 32
        ranks = indices[: len(sort_keys)]
        run_starts = ranks.copy()
        run_starts[1:] *= buckets[1:] != buckets[:-1]
        slots = cursors.take(buckets) + ranks - np.maximum.accumulate(run_starts)
        suffix_array[slots] = batch.take(sort_keys & 0xFFFFFFFF) - 1
        np.add.at(cursors, buckets, 1)
