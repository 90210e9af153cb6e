"""Tests for univariate feature screening: exact ties, class-balanced models, and resuming a partial run."""

from fractions import Fraction

import numpy as np
import pytest
from numpy.testing import assert_allclose

from oddsmith.execution import create_local_dataframe
from oddsmith.operators import screening as operators
from oddsmith.operators.balanced_screening import (
    fit_balanced_models,
    fit_balanced_rules,
)
from oddsmith.plans.campaigns import Study
from oddsmith.plans.screening import CENTERED, screen_missing_features
from oddsmith.queries import screening
from oddsmith.queries.inputs import load_campaign_study
from oddsmith.sources.stored import KeyedTable
from tests import brute_force
from tests.comparing import values

KEY = ["position"]


def make_points(spark, columns, labels, folds):
    df = create_local_dataframe(
        spark,
        zip(zip(*columns), labels, folds),
        "features array<double>, label int, fold int",
    )
    return operators.explode_to_points(df.repartition(3), "features")


def balanced_model(x, y):
    if abs(x[y == 1].mean() - x[y == 0].mean()) < 1e-15:
        return 0.0, 0.0
    (slope,), intercept = brute_force.fit_logistic(x[:, None], y, c=10, balanced=True)
    return slope, intercept


@pytest.fixture(scope="module")
def true_fits(local):
    return {
        (name, fold): balanced_model(
            x[local.fold_15 != fold], local.y[local.fold_15 != fold]
        )
        for name, x in zip(local.names, local.x.T)
        for fold in range(15)
    }


def test_centered_rule_matches_exact_arithmetic(spark):
    """Use a small, low-cardinality sample so that ties with the mean and zero covariances are common."""
    rng = np.random.default_rng(3)
    labels, folds = [0, 1] * 6, [0, 0, 1, 1, 2, 2] * 2
    int_columns = rng.integers(0, 3, size=(150, 12)).tolist() + [[1] * 12]
    exact_columns = [
        [Fraction(value) + 10**12 for value in column] for column in int_columns
    ]
    exact_columns += [
        [Fraction(value, 10) + 7 for value in column] for column in int_columns
    ]
    expected = {}
    for position, column in enumerate(exact_columns):
        for fold in range(3):
            train_rows = [(x, y) for x, y, f in zip(column, labels, folds) if f != fold]
            mean = sum(x for x, _ in train_rows) / len(train_rows)
            covariance = sum((x - mean) * y for x, y in train_rows)
            cells = [
                2 * y + ((x - mean) * covariance > 0)
                for x, y, f in zip(column, labels, folds)
                if f == fold
            ]
            expected[position, fold] = np.bincount(cells, minlength=4).tolist()

    points = make_points(spark, np.array(exact_columns, dtype=float), labels, folds)
    counts = operators.held_out_confusion_counts(
        points, operators.fit_centered_rules(points, KEY), KEY
    )
    assert {
        (position, fold): cells for position, fold, *cells in counts.collect()
    } == expected


def test_predicts_zero_when_training_data_is_missing_a_class(spark):
    points = make_points(
        spark, [[1.0, 2.0, 9.0], [None, None, 4.0]], [0, 0, 1], [1, 1, 0]
    )
    for fit_rules in (operators.fit_centered_rules, fit_balanced_rules):
        counts = operators.held_out_confusion_counts(
            points, fit_rules(points, KEY), KEY
        )
        assert sorted(values(counts)) == [
            (0, 0, 0, 0, 1, 0),
            (0, 1, 2, 0, 0, 0),
            (1, 0, 0, 0, 1, 0),
        ]


def test_balanced_fit_handles_separating_constant_and_uninformative_features(spark):
    labels = np.array([0, 0, 0, 0, 1, 1] * 400)
    columns = [2.0 * labels - 1, np.full(2400, 0.1), np.tile([0.1, 0.7], 1200)]
    fits = fit_balanced_models(
        make_points(spark, columns, labels, np.arange(2400) // 1200), KEY, held_out=[0]
    )
    separating, constant, uninformative = values(
        fits.orderBy("position").select("slope", "intercept")
    )
    assert separating == pytest.approx(
        balanced_model(columns[0][:1200], labels[:1200]), abs=1e-6
    )
    assert constant == uninformative == (0.0, 0.0)


def test_balanced_coefficients(spark, awkward_dir, local, true_fits):
    fits = screening.screen_balanced_fits(spark, awkward_dir).collect()
    assert len(fits) == len(true_fits)
    for feature, fold, train_count, *coefficients in fits:
        assert train_count == (local.fold_15 != fold).sum()
        assert_allclose(coefficients, true_fits[feature, fold], rtol=1e-6, atol=1e-8)


def test_balanced_scores(spark, awkward_dir, local, true_fits):
    scores = (
        screening.screen_balanced(spark, awkward_dir).toPandas().set_index("feature")
    )
    assert sorted(scores.index) == sorted(local.names)
    for name, x in zip(local.names, local.x.T):
        fold_metrics = [
            brute_force.compute_screening_metrics(
                local.y[test_mask], np.polyval(true_fits[name, fold], x[test_mask]) > 0
            )
            for fold, test_mask in enumerate(local.fold_15 == np.arange(15)[:, None])
        ]
        for metric in fold_metrics[0]:
            fold_scores = np.array([fold[metric] for fold in fold_metrics])
            actual = scores.loc[name, [f"test_{metric}", f"test_{metric}_std"]]
            assert_allclose(
                actual, [fold_scores.mean(), 2 * fold_scores.std()], atol=1e-9
            )


def test_balanced_holdout(spark, awkward_dir, local):
    reports = {
        row.feature: row[1:]
        for row in screening.screen_holdout_balanced(spark, awkward_dir).collect()
    }
    train_mask = local.screen_train
    y = local.y[~local.screen_train]
    for name, x in zip(local.names, local.x.T):
        y_pred = (
            np.polyval(
                balanced_model(x[train_mask], local.y[train_mask]), x[~train_mask]
            )
            > 0
        )
        confusion_rates = [
            (y_pred[y == label] == prediction).mean()
            for label in (0, 1)
            for prediction in (0, 1)
        ]
        assert reports[name] == pytest.approx(
            (len(y), (y_pred == y).mean(), *confusion_rates)
        )


def test_restart_screens_only_missing_features(spark, awkward_dir, local, tmp_path):
    study = load_campaign_study(spark, awkward_dir)
    scores = KeyedTable(spark, str(tmp_path), ["feature"])
    assert (
        screen_missing_features(study, CENTERED, scores, 1, batch_size=2, stop_after=3)
        == local.names[:3]
    )
    assert screen_missing_features(study, CENTERED, scores, 2) == local.names[3:]
    assert screen_missing_features(study, CENTERED, scores, 3) == []
    assert sorted(values(scores.read().select("feature"))) == sorted(local.names)
    modified_study = Study(study.cleaned.where("row_id != -1"), study.encoder)
    assert screen_missing_features(modified_study, CENTERED, scores, 4) == local.names
