"""Mergeable mean and covariance statistics for feature vectors."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oddsmith.batches import reduce_batches, to_matrix


@dataclass(frozen=True, eq=False)
class Moments:
    """The count, mean and scatter matrix (sum of centered outer products) of a set of vectors.

    Adding two instances merges their moments, avoiding the catastrophic cancellation of raw sums of squares.
    """

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Moments":
        mean = vectors.mean(axis=0)
        centered = vectors - mean
        return cls(len(vectors), mean, centered.T @ centered)

    def __add__(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n)
        )
        return Moments(n, self.mean + delta * (other.n / n), scatter)

    def to_dict(self) -> dict:
        return {
            "n": self.n,
            "mean": self.mean.tolist(),
            "scatter": self.scatter.tolist(),
        }

    @classmethod
    def from_dict(cls, data: dict) -> "Moments":
        return cls(data["n"], np.array(data["mean"]), np.array(data["scatter"]))


def moments(df: DataFrame) -> Moments | None:
    """Compute the moments of the ``features`` column in a single pass, or return None if ``df`` is empty."""
    return compute_moments_by_group(df, []).get(())


def compute_moments_by_group(
    df: DataFrame, group_cols: Sequence[str]
) -> dict[tuple[int, ...], Moments]:
    """Compute moments in a single pass, grouped by low-cardinality integer columns such as fold and label."""

    def summarize_batch(batch: pa.RecordBatch) -> dict[tuple, dict]:
        if any(batch[name].null_count for name in group_cols):
            raise ValueError(
                f"The columns {', '.join(group_cols)} must not hold nulls."
            )
        vectors = to_matrix(batch["features"])
        if not group_cols:
            return {(): vars(Moments.of(vectors))}
        indexed = pa.table(
            batch.select(group_cols).append_column("row", np.arange(batch.num_rows))
        )
        grouped = indexed.group_by(group_cols, use_threads=False).aggregate(
            [("row", "list")]
        )
        keys = zip(*(grouped[name].to_pylist() for name in group_cols))
        return {
            key: vars(Moments.of(vectors[indices.values]))
            for key, indices in zip(keys, grouped["row_list"])
        }

    def merge(left: dict, right: dict) -> dict:
        common_keys = left.keys() & right.keys()
        return (
            left
            | right
            | {
                key: vars(Moments(**left[key]) + Moments(**right[key]))
                for key in common_keys
            }
        )

    merged = (
        reduce_batches(df.select("features", *group_cols), summarize_batch, merge) or {}
    )
    return {key: Moments(**fields) for key, fields in merged.items()}
