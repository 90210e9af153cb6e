"""NumPy helpers for Arrow batches, used for dense linear algebra that Spark SQL cannot express."""

import math
import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

Summary = TypeVar("Summary")

# Maximum number of summaries that a single task or the driver merges at a time.
FAN_IN = 32
BUNDLE_SCHEMA = "part int, bundle binary"


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of finite, equal-length vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = (
        vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    )
    if vectors.null_count or not np.isfinite(values).all():
        raise ValueError(
            "Features must not be null, NaN or infinite; fill or filter such rows first."
        )
    if np.ptp(vectors.value_lengths().to_numpy()):
        raise ValueError("All feature vectors must have the same length.")
    return values.reshape(len(vectors), -1)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def bundle_by_partition(rows: DataFrame, part: str) -> DataFrame:
    """Serialize each batch into one compressed bundle per value of the ``part`` column, as ``BUNDLE_SCHEMA`` rows.

    When the input is clustered by ``part``, Spark shuffles, sorts and caches a few values instead of thousands.
    """

    def bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from to_bundles(batch, batch[part].to_numpy()).to_batches()

    return rows.mapInArrow(bundle_batches, BUNDLE_SCHEMA)


def to_bundles(rows: pa.RecordBatch, partition_ids: np.ndarray) -> pa.Table:
    """Serialize ``rows`` into one Arrow IPC bundle per partition. ``partition_ids`` has one entry per row."""
    sort_indices = np.argsort(partition_ids, kind="stable")
    bundles = []
    unique_ids, starts = np.unique(partition_ids[sort_indices], return_index=True)
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for row_indices in np.split(sort_indices, starts)[1:]:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_batch(rows.take(row_indices))
        bundles.append(sink.getvalue().to_pybytes())
    return pa.table(
        {
            "part": pa.array(unique_ids, pa.int32()),
            "bundle": pa.array(bundles, pa.binary()),
        }
    )


def from_bundles(bundles: pa.Table | pa.RecordBatch) -> Iterator[pa.Table]:
    """Lazily deserialize each bundle into an Arrow table."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return (
        pa.ipc.open_stream(bundle.as_buffer(), options=options).read_all()
        for bundle in bundles["bundle"]
    )


def reduce_batches(
    rows: DataFrame,
    summarize: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary],
) -> Summary | None:
    """Summarize each batch and merge the summaries in a single pass. Return None if ``rows`` is empty.

    Summaries must consist of built-in types and arrays. Beyond ``FAN_IN`` partitions, a tree reduction is used
    so that no single process has to merge every partition's summary.
    """

    def merge_nullable(left: Summary | None, right: Summary | None) -> Summary | None:
        if left is None or right is None:
            return right if left is None else left
        return merge(left, right)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = reduce(
            merge_nullable,
            (summarize(batch) for batch in batches if batch.num_rows),
            None,
        )
        yield pa.record_batch({"summary": [pickle.dumps(summary)]})

    def deserialize(row: Row) -> Summary | None:
        return pickle.loads(row.summary)

    summary_df = rows.mapInArrow(summarize_partition, "summary binary")
    num_partitions = summary_df.rdd.getNumPartitions()
    if num_partitions <= FAN_IN:
        return reduce(merge_nullable, map(deserialize, summary_df.collect()), None)
    return summary_df.rdd.map(deserialize).treeReduce(
        merge_nullable, depth=math.ceil(math.log(num_partitions, FAN_IN))
    )
