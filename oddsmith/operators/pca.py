"""Principal component analysis (PCA) with mean centring, no whitening and deterministic signs.

Spark aggregates the rows into a covariance matrix in ``fit_pca``, or into its product with a few vectors in
``fit_truncated_pca``. Only that model-sized result is decomposed on the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.batches import reduce_batches, to_list_array, to_matrix
from oddsmith.execution import cached, create_local_dataframe
from oddsmith.operators.leaderboards import RANKING_DECIMALS
from oddsmith.operators.moments import Moments, moments

_OVERSAMPLING = 10
# Tolerance for treating eigenvalues as equal, relative to the largest eigenvalue.
_EIGENVALUE_TOLERANCE = 1e-13
_NO_ROWS_MESSAGE = "Principal components need at least one row."


@dataclass(frozen=True, eq=False)
class Pca:
    """A fitted PCA model. The rows of ``axes`` are orthonormal and ordered by descending sample variance."""

    n: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def from_moments(cls, stats: Moments) -> "Pca":
        covariance = stats.scatter / max(stats.n - 1, 1)
        variances, axes = _eigenpairs(covariance)
        return cls(
            stats.n,
            stats.mean,
            _normalize_signs(axes),
            variances,
            float(variances.cumsum()[-1]),
        )

    def leading(self, n_components: int) -> "Pca":
        """Return a model with only the first ``n_components`` components, or all of them if there are fewer."""
        return replace(
            self, axes=self.axes[:n_components], variances=self.variances[:n_components]
        )

    def project(self, df: DataFrame) -> DataFrame:
        """Add ``scores`` by centring ``features`` on the fitted mean and projecting onto each axis."""
        mean, axes = self.mean, self.axes

        @F.arrow_udf("array<double>")
        def compute_scores(features: pa.Array) -> pa.Array:
            projected = (to_matrix(features) - mean) @ axes.T
            return to_list_array(projected.ravel(), np.full(len(projected), len(axes)))

        return df.withColumn("scores", compute_scores("features"))

    def variance_curve(self, spark: SparkSession) -> DataFrame:
        """Return each component's variance, explained variance ``ratio`` and ``cumulative`` ratio."""
        cumulative_variances = np.cumsum(self.variances)
        curve = zip(
            range(1, len(cumulative_variances) + 1),
            self.variances,
            cumulative_variances,
        )
        return create_local_dataframe(
            spark, curve, "component int, variance double, running double"
        ).select(
            "component",
            "variance",
            F.try_divide("variance", F.lit(self.total_variance)).alias("ratio"),
            F.try_divide("running", F.lit(self.total_variance)).alias("cumulative"),
        )

    def loadings(self, spark: SparkSession, feature_names: Sequence[str]) -> DataFrame:
        """Return each feature's ``loading`` on each component, with its ``magnitude`` and ``rank`` by magnitude."""
        ranked_loadings = [
            (component, feature_names[index], axis[index], abs(axis[index]), rank)
            for component, axis in enumerate(self.axes, 1)
            for rank, index in enumerate(_argsort_by_magnitude(axis), 1)
        ]
        return create_local_dataframe(
            spark,
            ranked_loadings,
            "component int, feature string, loading double, magnitude double, rank int",
        )

    def to_dict(self) -> dict:
        return {name: np.asarray(value).tolist() for name, value in vars(self).items()}

    @classmethod
    def from_dict(cls, data: dict) -> "Pca":
        return cls(
            **{
                name: np.array(value) if isinstance(value, list) else value
                for name, value in data.items()
            }
        )


def top_loadings(loadings_df: DataFrame, component: int, top_n: int = 10) -> DataFrame:
    """Return the signed loadings of the ``top_n`` features by magnitude for a 1-based ``component``."""
    is_top_loading = (F.col("component") == component) & (F.col("rank") <= top_n)
    return loadings_df.where(is_top_loading).select("rank", "feature", "loading")


def with_scatter_axes(projected_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Select ``keep_cols``, the first two scores as ``pc1`` and ``pc2``, and the full ``scores`` array."""
    return projected_df.select(
        *keep_cols,
        F.get("scores", 0).alias("pc1"),
        F.get("scores", 1).alias("pc2"),
        "scores"
    )


def fit_pca(df: DataFrame) -> Pca:
    """Fit an exact PCA with all components to the ``features`` column in a single pass."""
    stats = moments(df)
    if stats is None:
        raise ValueError(_NO_ROWS_MESSAGE)
    return Pca.from_moments(stats)


def fit_truncated_pca(
    df: DataFrame,
    n_components: int,
    n_features: int,
    tolerance: float = 1e-4,
    seed: int = 0,
) -> Pca:
    """Approximate the leading components without building the full covariance matrix.

    Block Krylov iteration (Musco and Musco, 2015) stops when a pass's relative gain in explained variance is within
    ``tolerance``. The reported variances are exact for the returned axes. Prefer this to ``fit_pca`` for about a
    thousand features or more.
    """
    with cached(df.select("features")) as features_df:
        n, mean = _count_and_mean(features_df)
        basis = scatter_products = np.empty((n_features, 0))
        block = np.random.default_rng(seed).standard_normal(
            (n_features, n_components + _OVERSAMPLING)
        )
        explained_scatter, gain = 0.0, np.inf
        while basis.shape[1] < n_features and gain > tolerance * explained_scatter:
            new_vectors = np.linalg.qr(np.hstack([basis, block]))[0][
                :, basis.shape[1] :
            ]
            block, total_scatter = _scatter_matmul(features_df, mean, new_vectors)
            basis, scatter_products = np.hstack([basis, new_vectors]), np.hstack(
                [scatter_products, block]
            )
            eigenvalues, eigenvectors = _eigenpairs(basis.T @ scatter_products)
            gain = eigenvalues[:n_components].sum() - explained_scatter
            explained_scatter += gain
    degrees_of_freedom = max(n - 1, 1)
    axes = _normalize_signs(eigenvectors[:n_components] @ basis.T)
    return Pca(
        n,
        mean,
        axes,
        eigenvalues[:n_components] / degrees_of_freedom,
        total_scatter / degrees_of_freedom,
    )


def _add_pairs(left: tuple, right: tuple) -> tuple:
    return left[0] + right[0], left[1] + right[1]


def _count_and_mean(features_df: DataFrame) -> tuple[int, np.ndarray]:
    totals = reduce_batches(
        features_df,
        lambda batch: (batch.num_rows, to_matrix(batch[0]).sum(axis=0)),
        _add_pairs,
    )
    if totals is None:
        raise ValueError(_NO_ROWS_MESSAGE)
    return totals[0], totals[1] / totals[0]


def _scatter_matmul(
    features_df: DataFrame, mean: np.ndarray, block: np.ndarray
) -> tuple[np.ndarray, float]:
    """Compute ``S @ block`` and ``trace(S)`` without building the scatter matrix ``S``."""

    def aggregate_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, float]:
        centered = to_matrix(batch[0]) - mean
        return centered.T @ (centered @ block), float(np.vdot(centered, centered))

    return reduce_batches(features_df, aggregate_batch, _add_pairs)


def _eigenpairs(symmetric_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order, clipped at zero, and their eigenvectors as rows.

    Eigenvectors of repeated eigenvalues are not unique and would depend on floating-point noise. Each eigenspace
    is rotated to the basis that also diagonalizes the diagonal matrix of feature indices within it, so the
    result is independent of partitioning.
    """
    values, vectors = np.linalg.eigh(symmetric_matrix)
    indices = np.arange(len(values))
    eigenspaces = np.split(
        vectors,
        np.flatnonzero(np.diff(values) > _EIGENVALUE_TOLERANCE * values[-1]) + 1,
        axis=1,
    )
    canonical_vectors = np.hstack(
        [basis @ np.linalg.eigh(basis.T * -indices @ basis)[1] for basis in eigenspaces]
    )
    return np.maximum(values[::-1], 0.0), canonical_vectors.T[::-1]


def _argsort_by_magnitude(axis: np.ndarray) -> np.ndarray:
    """Return indices sorted by descending magnitude, breaking ties by feature order."""
    return np.argsort(-np.abs(axis).round(RANKING_DECIMALS), kind="stable")


def _normalize_signs(axes: np.ndarray) -> np.ndarray:
    """Orient each axis so that its largest-magnitude loading is positive."""
    return (
        np.array(
            [
                axis if axis[_argsort_by_magnitude(axis)[0]] > 0 else -axis
                for axis in axes
            ]
        )
        + 0.0
    )
