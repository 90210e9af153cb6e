"""Vectorized word tokenization, with words represented as spans in a shared byte buffer."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from oddsmith.llm.arrays import (
    HASH_MULTIPLIER,
    to_byte_buffer,
    uint64_windows,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)


def is_space(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the unsigned codes that are ASCII whitespace (space, or tab through carriage return)."""
    return (codes == 32) | (codes - 9 <= 4)


@dataclass(frozen=True)
class WordSpans:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``j`` contains words ``offsets[j]:offsets[j + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, fold_ascii: bool = False) -> Self:
        """Split texts on ASCII whitespace, first lowercasing A-Z if ``fold_ascii`` is set."""
        data, offsets = to_byte_buffer(texts)
        if fold_ascii:
            data = data | (data - ord("A") < 26).view(np.uint8) * np.uint8(32)
        return cls.where(data, offsets, ~is_space(data))

    @classmethod
    def where(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> Self:
        """Build spans from the maximal runs of true values in ``word_mask`` within each text."""
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing it in 8-byte chunks."""
        windows = uint64_windows(self.data)
        lengths = self.ends - self.starts

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = windows[starts] << (np.maximum(8 - remaining, 0) * 8).view(
                np.uint64
            )
            return mix64(chunks + remaining.view(np.uint64) * HASH_MULTIPLIER)

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, num_extra_chunks)
        chunk_offsets = concat_ranges(1, num_extra_chunks) * 8
        chunk_hashes = hash_chunks(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(num_extra_chunks)[:-1]
        )
        return mix64(hashes)
