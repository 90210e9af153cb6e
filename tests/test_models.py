"""Tests for logistic regression and hyperparameter tuning against a single-machine solver and MLlib."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose

from oddsmith.execution import create_local_dataframe
from oddsmith.operators import tuning
from oddsmith.operators.newton import Derivatives, NewtonSolver, minimize
from oddsmith.queries import models
from tests import brute_force
from tests.brute_force import scores, sigmoid
from tests.comparing import run_sql, values


@pytest.fixture
def rows(spark, local):
    return create_local_dataframe(
        spark,
        zip(local.x, local.y, local.fold_15 % 3),
        "features array<double>, label int, fold int",
    )


@pytest.fixture(scope="module")
def final_scores(local):
    return scores(
        local.x, local.y, local.train, components=20, c=10, fit_intercept=False
    )


@pytest.fixture(scope="module")
def grid_accuracies(local):
    """Return the mean cross-validation accuracy of each grid candidate, in tie-breaking order."""
    x = local.x[local.train]
    y = local.y[local.train]
    folds = local.fold_5[local.train]

    def compute_accuracy(fold, **params):
        return ((scores(x, y, folds != fold, 20, **params) > 0) == y)[
            folds == fold
        ].mean()

    return {
        (c, intercept, penalty): np.mean(
            [
                compute_accuracy(f, c=c, fit_intercept=intercept, penalty=penalty)
                for f in range(5)
            ]
        )
        for c in (0.001, 0.01, 1, 10)
        for intercept in (True, False)
        for penalty in ("l1", "l2")
    }


def test_default_coefficients(spark, awkward_dir, local):
    expected = dict(
        zip(
            [*local.names, "intercept"],
            np.append(*brute_force.fit_logistic(local.x, local.y)),
        )
    )
    assert dict(values(models.logreg_fit(spark, awkward_dir))) == pytest.approx(
        expected, abs=1e-7
    )


def test_regularization_path_models_minimize_objective(spark, awkward_dir, local):
    penalty_path = (
        models.logreg_penalty_path(spark, awkward_dir)
        .toPandas()
        .groupby(["c", "penalty", "balanced"])
    )
    assert len(penalty_path) == 16
    for (c, penalty, balanced), terms in penalty_path:
        coefficients = terms.set_index("term").coefficient
        weights = coefficients[local.names].to_numpy()
        actual_objective = brute_force.objective(
            local.x, local.y, weights, coefficients.intercept, c, penalty, balanced
        )
        reference_fit = brute_force.fit_logistic(
            local.x, local.y, c, penalty, balanced=balanced
        )
        assert_allclose(terms.objective, actual_objective, rtol=1e-11)
        assert actual_objective <= brute_force.objective(
            local.x, local.y, *reference_fit, c, penalty, balanced
        ) * (1 + 1e-9)
    assert (
        not penalty_path.get_group((0.001, "l1", True))
        .query("term != 'intercept'")
        .coefficient.any()
    )


def test_baseline_predictions(spark, awkward_dir, local):
    predictions = (
        models.logreg_baseline(spark, awkward_dir).toPandas().sort_values("row_id")
    )
    test_mask = ~local.train
    assert (list(predictions.row_id), list(predictions.label)) == (
        list(local.ids[test_mask]),
        list(local.y[test_mask]),
    )
    assert_allclose(
        predictions.probability,
        sigmoid(scores(local.x, local.y, local.train))[test_mask],
        atol=1e-7,
    )
    assert list(predictions.prediction) == list(predictions.probability > 0.5)


def test_final_classifier(spark, awkward_dir, local, final_scores):
    predictions = models.pca_logreg(spark, awkward_dir).toPandas().sort_values("row_id")
    assert list(predictions.split == "train") == list(local.train)
    assert_allclose(predictions.probability, sigmoid(final_scores), atol=1e-7)


def test_final_report(spark, awkward_dir, local, final_scores):
    report = models.pca_logreg_report(spark, awkward_dir).collect()
    assert len(report) == 4
    for split, label, *metrics in report:
        split_mask = local.train == (split == "train")
        is_actual = local.y[split_mask] == label
        is_predicted = (final_scores[split_mask] > 0) == label
        precision = is_actual[is_predicted].mean()
        recall = is_predicted[is_actual].mean()
        f1 = 2 / (1 / precision + 1 / recall)
        assert metrics == pytest.approx(
            [
                is_actual.sum(),
                precision,
                recall,
                f1,
                round((is_actual == is_predicted).mean(), 5),
            ]
        )


def test_live_campaigns_are_scored_by_the_reloaded_model(spark, awkward_dir, local):
    live_sql = "SELECT DISTINCT row_id, campaign_id FROM new_campaigns WHERE state = 'live' ORDER BY row_id"
    live_campaigns = run_sql(live_sql, awkward_dir)
    x = np.vstack(
        [
            local.x,
            local.later_x[
                local.later.row_id.isin(live_campaigns["row_id"].to_pylist())
            ],
        ]
    )
    padding = (0, live_campaigns.num_rows)
    expected = sigmoid(
        scores(
            x,
            np.pad(local.y, padding),
            np.pad(local.train, padding),
            20,
            c=10,
            fit_intercept=False,
        )
    )
    scored = (
        models.score_live_campaigns(spark, awkward_dir).toPandas().sort_values("row_id")
    )
    assert list(scored.campaign_id) == live_campaigns["campaign_id"].to_pylist()
    assert_allclose(scored.probability, expected[len(local.x) :], atol=1e-7)
    assert scored.prediction.isna().any() and list(scored.prediction.isna()) == list(
        scored.probability.isna()
    )


def test_component_sweep(spark, awkward_dir, local):
    test_mask = ~local.train
    correct_by_k = {
        k: (scores(local.x, local.y, local.train, k) > 0) == local.y
        for k in (2, 5, 10, 15, 20)
    }
    accuracies = {
        k: is_correct[test_mask].mean() for k, is_correct in correct_by_k.items()
    }
    expected = [
        (k, test_mask.sum(), round(accuracy, 5)) for k, accuracy in accuracies.items()
    ]
    assert sorted(values(models.component_sweep(spark, awkward_dir))) == expected


def test_cross_validation(spark, awkward_dir, local):
    folds = models.cross_validate_logreg(spark, awkward_dir).collect()
    assert sorted(row.fold for row in folds) == list(range(15))
    for row in folds:
        held_out = local.fold_15 == row.fold
        predictions = scores(local.x, local.y, ~held_out, c=10, balanced=True) > 0
        expected = brute_force.compute_screening_metrics(
            local.y[held_out], predictions[held_out]
        )
        assert row.asDict() == pytest.approx(
            expected | {"fold": row.fold, "n": held_out.sum()}
        )


def test_grid_search(spark, awkward_dir, grid_accuracies):
    ranking = values(models.grid_search(spark, awkward_dir).orderBy("rank"))
    expected_order = sorted(
        grid_accuracies.items(), key=lambda candidate: -round(candidate[1], 9)
    )
    assert ranking == [
        (*params, pytest.approx(accuracy), rank)
        for rank, (params, accuracy) in enumerate(expected_order, 1)
    ]


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 10**6),
    st.sampled_from([0.01, 1.0, 1000.0]),
    st.booleans(),
    st.sampled_from([0.0, 1.0, 50.0]),
)
def test_newton_meets_the_optimality_conditions(seed, c, lasso, noise):
    """Check optimality, including with separable labels, collinear and constant columns, and heavy tails."""
    rng = np.random.default_rng(seed)
    x = rng.standard_t(2, size=(40, 3))
    y = np.append([0, 1], x[2:, 0] + noise * rng.normal(size=38) > 0)
    x[:2, 0] = -1, 1
    design = np.column_stack([x, -x[:, 0], np.zeros(40), np.ones(40)])
    penalty_mask = np.append(np.ones(5), 0.0)

    def compute_derivatives(weights):
        p = sigmoid(design @ weights)
        loss = np.logaddexp(0, (1 - 2 * y) * (design @ weights)).sum()
        return Derivatives(
            c * loss,
            c * design.T @ (p - y),
            c * design.T @ (design * (p * (1 - p))[:, None]),
        )

    solver = NewtonSolver(
        np.zeros(6), l1=penalty_mask * lasso, l2=penalty_mask * (not lasso)
    )
    minimize({0: solver}, lambda trials: {0: compute_derivatives(trials[0])})
    subgradient = (
        compute_derivatives(solver.best).gradient
        + solver.l2 * solver.best
        + solver.l1 * np.sign(solver.best)
    )
    assert solver.converged
    assert (np.abs(subgradient) <= solver.l1 * (solver.best == 0) + 1e-5).all()
