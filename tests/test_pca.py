"""Tests for PCA against a singular value decomposition of the full dataset."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from oddsmith import batches
from oddsmith.execution import create_local_dataframe
from oddsmith.operators import pca
from oddsmith.operators.moments import moments
from oddsmith.plans.component_space import ComponentSpace, update_saved_space
from oddsmith.queries import components
from oddsmith.queries.inputs import (
    load_campaign_study,
    load_new_campaigns,
    load_valid_embeddings,
)
from tests.brute_force import compute_principal_axes
from tests.comparing import values


def make_features_df(spark, matrix):
    return create_local_dataframe(
        spark, [(row,) for row in matrix], "features array<double>"
    )


@pytest.fixture(scope="module")
def loadings(spark, awkward_dir):
    return components.pca_loadings(spark, awkward_dir).toPandas()


@pytest.fixture(scope="module")
def axes(loadings, local):
    return loadings.pivot(index="component", columns="feature", values="loading")[
        local.names
    ].to_numpy()


def test_variance_curve(spark, awkward_dir, local):
    curve = components.pca_variance_curve(spark, awkward_dir).toPandas()
    variances = compute_principal_axes(local.x)[0]
    assert list(curve.component) == list(range(1, len(local.names) + 1))
    assert_allclose(curve.variance, variances, atol=1e-10)
    assert_allclose(curve.ratio, variances / variances.sum(), atol=1e-10)
    assert_allclose(curve.cumulative, variances.cumsum() / variances.sum(), atol=1e-10)
    assert curve.cumulative.is_monotonic_increasing and curve.cumulative.max() <= 1


def test_axes_are_orthonormal_eigenvectors_of_the_covariance(local, axes):
    assert_allclose(axes @ axes.T, np.eye(len(axes)), atol=1e-10)
    assert_allclose(
        axes @ np.cov(local.x.T) @ axes.T,
        np.diag(compute_principal_axes(local.x)[0]),
        atol=1e-10,
    )


def test_axes_of_equal_variance_do_not_depend_on_partitioning(spark, local, axes):
    """Categories that occur only once produce components with exactly equal variance."""
    assert np.abs(np.diff(compute_principal_axes(local.x)[0])).min() < 1e-14
    assert_allclose(
        pca.fit_pca(make_features_df(spark, local.x).repartition(7)).axes,
        axes,
        atol=1e-7,
    )


def test_loadings_are_signed_and_ranked(spark, awkward_dir, local, loadings, axes):
    assert (loadings.query("rank == 1").loading > 0).all()
    assert_allclose(loadings.magnitude, loadings.loading.abs())
    top_indices = np.argsort(-np.abs(axes[1]).round(9), kind="stable")[:10]
    expected = [
        (rank, local.names[i], pytest.approx(axes[1, i]))
        for rank, i in enumerate(top_indices, 1)
    ]
    assert sorted(values(components.pca_top_loadings(spark, awkward_dir))) == expected


def test_scores_preserve_labels(spark, awkward_dir, local, axes):
    scores = components.pca_scores(spark, awkward_dir).toPandas().sort_values("row_id")
    expected = (local.x - local.x.mean(axis=0)) @ axes.T
    assert (list(scores.row_id), list(scores.label)) == (list(local.ids), list(local.y))
    assert_allclose(np.stack(scores.scores), expected, atol=1e-6)
    assert_allclose(scores[["pc1", "pc2"]], expected[:, :2], atol=1e-6)


def test_new_campaigns_are_projected_without_refitting(spark, awkward_dir, local, axes):
    scores = (
        components.pca_project_new_campaigns(spark, awkward_dir)
        .toPandas()
        .sort_values("row_id")
    )
    is_complete = np.isfinite(local.later_x).all(axis=1)
    assert list(scores.row_id) == list(local.later.row_id[is_complete])
    assert_allclose(
        np.stack(scores.scores),
        (local.later_x[is_complete] - local.x.mean(axis=0)) @ axes[:20].T,
        atol=1e-6,
    )


def test_incremental_update_matches_full_refit(spark, awkward_dir, local):
    combined_x = np.vstack(
        [
            local.x,
            local.later_x[
                np.isfinite(local.later_x).all(axis=1) & local.later.label.notna()
            ],
        ]
    )
    curve = components.incremental_pca(spark, awkward_dir).toPandas()
    assert set(curve.n) == {len(combined_x)}
    assert_allclose(curve.variance, compute_principal_axes(combined_x)[0], atol=1e-10)


def test_repeated_or_empty_update_is_noop(spark, awkward_dir, tmp_path):
    path = str(tmp_path)
    new_campaigns_df = load_new_campaigns(spark, awkward_dir)
    ComponentSpace.fit(load_campaign_study(spark, awkward_dir)).save(spark, path)
    updated_space = update_saved_space(spark, path, new_campaigns_df, "june")
    update_saved_space(spark, path, new_campaigns_df, "june")
    update_saved_space(spark, path, new_campaigns_df.limit(0), "july")
    assert ComponentSpace.load(spark, path).pca.to_dict() == updated_space.pca.to_dict()


def test_approximate_pca_of_embeddings(spark, awkward_dir):
    x = np.array(values(load_valid_embeddings(spark, awkward_dir).select("features")))
    actual = components.pca_vectors_approx(spark, awkward_dir).toPandas()
    leading_axes = actual.pivot(
        index="component", columns="dimension", values="loading"
    ).to_numpy()
    variances = actual.groupby("component").variance.first()
    assert_allclose(leading_axes @ leading_axes.T, np.eye(20), atol=1e-9)
    assert_allclose(variances, (x @ leading_axes.T).var(axis=0, ddof=1))
    assert (
        variances.is_monotonic_decreasing
        and variances.sum() >= 0.99 * compute_principal_axes(x)[0][:20].sum()
    )


@pytest.mark.parametrize("rank", [3, 300])
def test_truncated_pca_handles_vectors_too_wide_for_covariance_matrix(spark, rank):
    rng, n_features = np.random.default_rng(1), 1100
    x = rng.normal(size=(300, rank)) @ rng.normal(size=(rank, n_features)) + 50
    model = pca.fit_truncated_pca(make_features_df(spark, x), 5, n_features)
    assert_allclose(model.axes @ model.axes.T, np.eye(5), atol=1e-9)
    assert_allclose(model.variances, (x @ model.axes.T).var(axis=0, ddof=1), atol=1e-9)
    assert model.variances.sum() >= 0.99 * compute_principal_axes(x)[0][:5].sum()
    assert model.total_variance == pytest.approx(x.var(axis=0, ddof=1).sum())


def test_moments_are_numerically_stable_with_large_offset_and_deep_merge_tree(
    spark, monkeypatch
):
    monkeypatch.setattr(batches, "FAN_IN", 2)
    x = np.random.default_rng(2).normal(size=(200, 3)) + 1e8
    merged = moments(
        make_features_df(spark, x).repartition(9, F.expr("int(features[0]) % 4"))
    )
    assert merged.n == 200
    assert_allclose(merged.scatter / 199, np.cov(x.T), atol=1e-6)


@pytest.mark.parametrize(
    ("matrix", "error", "message"),
    [
        ([], ValueError, "at least one row"),
        ([[1.0, None]], PythonException, "must not be null"),
        ([[1.0], [1.0, 2.0, 3.0]], PythonException, "same length"),
    ],
)
def test_invalid_input_raises_descriptive_error(spark, matrix, error, message):
    with pytest.raises(error, match=message):
        pca.fit_pca(make_features_df(spark, matrix).coalesce(1))
