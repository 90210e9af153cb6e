"""Helpers for merging spans and removing them from texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.batches import to_list_array
from oddsmith.llm.arrays import from_byte_buffer, lengths_to_offsets

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def group_spans_by_key(spans: DataFrame) -> DataFrame:
    """Collect rows of ``key``, ``start`` and ``end`` into one ``spans`` list per key."""
    return spans.groupBy("key").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each row and return them in sorted order."""
    if not len(rows):
        return rows, starts, ends
    starts = np.sort(rows << 32 | starts)
    ends = np.sort(rows << 32 | ends)
    gaps = starts[1:] > ends[:-1]
    starts = starts[np.append(True, gaps)]
    ends = ends[np.append(gaps, True)]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def merge_span_lists(
    span_lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply ``merge_spans`` to a column of span lists, treating null lists as empty."""
    rows = np.repeat(
        np.arange(len(span_lists)), span_lists.value_lengths().fill_null(0).to_numpy()
    )
    return merge_spans(
        rows, *(field.to_numpy() for field in span_lists.flatten().flatten())
    )


def to_span_lists(
    n_rows: int, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    return to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        np.bincount(rows, minlength=n_rows),
    )


def remove_spans(
    data: np.ndarray,
    offsets: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    dtype: pa.DataType,
) -> pa.Array:
    """Remove spans from the texts. The spans must be sorted, disjoint and given as positions in ``data``."""
    segment_lengths = np.diff(
        np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    removed_lengths = np.bincount(rows, ends - starts, len(offsets) - 1).astype(
        np.int64
    )
    return from_byte_buffer(
        data[keep_mask], offsets - lengths_to_offsets(removed_lengths), dtype
    )
