"""Check queries against expected values computed by hand or row by row, independently of the reference SQL."""

import json
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from oddsmith.execution import create_local_dataframe
from oddsmith.operators.encoding import FeatureSpec
from oddsmith.operators.saved_models import SavedModels
from oddsmith.queries import evaluation, models, screening
from tests.brute_force import compute_screening_metrics
from tests.comparing import values

NUMERIC_COLUMNS = [
    "goal",
    "launched_month",
    "launch_duration",
    "created_duration",
    "name_word_len",
    "blurb_word_len",
]
SECONDS_PER_DAY = 86_400
# Columns: model_id, term, center, spread, weight.
MODEL_TERMS = [
    (1, "goal", 500.0, 250.0, -0.5),
    (1, "category_games", 0.5, 0.5, 1.0),
    (1, "intercept", 0.0, 1.0, 0.25),
    (2, "name_word_len", 2.0, 0.0, 1.0),
    (2, "staff_pick_1", 0.0, 1.0, 2.0),
]


@pytest.fixture(scope="module")
def truth():
    """Generate synthetic campaigns with the column values expected after cleaning."""
    rng, n = np.random.default_rng(12), 300
    ranges = zip(
        NUMERIC_COLUMNS, [(1, 1000), (1, 13), (1, 60), (60, 90), (1, 5), (1, 9)]
    )
    pdf = pd.DataFrame(
        {"row_id": np.arange(n) * 3}
        | {name: rng.integers(*bounds, n) for name, bounds in ranges}
    )
    pdf["label"] = (rng.random(n) * 1500 > pdf.goal + 8 * pdf.launch_duration).astype(
        int
    )
    pdf["goal"] = pdf.goal.where(pdf.row_id % 50 != 0)
    pdf["category"] = rng.choice(["art", "games", "rare"], n, p=[0.48, 0.48, 0.04])
    pdf["country"], pdf["staff_pick"] = rng.choice(["DE", "US"], n), rng.integers(
        2, size=n
    )
    pdf["backers_count"] = rng.integers(4, size=n) + 3 * pdf.label
    pdf["usd_pledged"] = pdf.backers_count * rng.integers(1, 50, n) / 4
    return pdf


@pytest.fixture(scope="module")
def folder(truth, tmp_path_factory):
    """Write the raw campaign records and model terms to Parquet and return their directory."""
    folder = tmp_path_factory.mktemp("by_hand")
    launched_at = (30 * truth.launched_month - 15) * SECONDS_PER_DAY
    deadline = launched_at + truth.launch_duration * SECONDS_PER_DAY + 5
    records = truth[
        ["row_id", "goal", "country", "backers_count", "usd_pledged"]
    ].assign(
        state=truth.label.map({0: "failed", 1: "successful"}),
        launched_at=launched_at,
        deadline=deadline,
        created_at=deadline - truth.created_duration * SECONDS_PER_DAY - 5,
        name=["ab " * word_count for word_count in truth.name_word_len],
        blurb=["c " * word_count for word_count in truth.blurb_word_len],
        category=[json.dumps({"slug": f"{parent}/topic"}) for parent in truth.category],
        staff_pick=truth.staff_pick == 1,
    )
    records.to_parquet(folder / "campaigns.parquet")
    pd.concat([records, records[:9]]).to_parquet(
        folder / "new_campaigns.parquet", index=False
    )
    terms = pd.DataFrame(
        MODEL_TERMS, columns=["model_id", "term", "center", "spread", "weight"]
    )
    terms.to_parquet(folder / "model_terms.parquet")
    return folder


@pytest.fixture(scope="module")
def log(truth, folder):
    """Write and return a prediction log in which row 5 is mislabeled and row 7 has no matching campaign."""
    log = pd.DataFrame(
        {
            "prediction_id": truth.index,
            "model_name": truth.country,
            "row_id": truth.row_id,
        }
    )
    log = log.assign(
        label=np.int32(truth.label ^ (log.index == 5)),
        prediction=np.int32(truth.goal < 500),
    )
    log.loc[7, "row_id"] = -1
    log.to_parquet(folder / "predictions.parquet")
    return log


def assign_expected_folds(y):
    folds = np.empty(len(y), int)
    for label in (0, 1):
        for fold, indices in enumerate(np.array_split(np.flatnonzero(y == label), 15)):
            folds[indices] = fold
    return folds


def centered_predictions(x, y, train_mask):
    x = np.array([Fraction(float(value)) for value in x])
    deviations = x - sum(x[train_mask]) / int(train_mask.sum())
    return deviations[~train_mask] * sum(deviations[train_mask & (y == 1)]) > 0


def mean_and_spread(x, y):
    x, y = np.asarray(x, float), np.asarray(y, int)
    x, y, folds = (
        column[np.isfinite(x)] for column in (x, y, assign_expected_folds(y))
    )
    fold_scores = [
        compute_screening_metrics(
            y[folds == fold], centered_predictions(x, y, folds != fold)
        )["balanced_accuracy"]
        for fold in np.unique(folds)
    ]
    return np.mean(fold_scores), 2 * np.std(fold_scores)


def assert_ranked(actual, features, y):
    """Assert that ``actual`` contains the expected (feature, mean, spread, rank) rows."""
    scores = {name: mean_and_spread(x, y) for name, x in features.items()}
    ranked_names = sorted(scores, key=lambda name: (-round(scores[name][0], 9), name))
    expected = {
        name: pytest.approx([*scores[name], rank])
        for rank, name in enumerate(ranked_names, 1)
    }
    assert {name: stats for name, *stats in actual.itertuples(index=False)} == expected


def count_confusion_cells(y, y_pred):
    return np.bincount(2 * np.asarray(y) + np.asarray(y_pred), minlength=4)


def compute_expected_scores(truth):
    model_1_scores = (
        -0.5 * (truth.goal - 500) / 250
        + np.where(truth.category == "games", 1, -1)
        + 0.25
    )
    return {1: model_1_scores, 2: truth.name_word_len - 2.0 + 2 * truth.staff_pick}


def test_ranks_all_columns(spark, truth, folder):
    features = truth[
        [*NUMERIC_COLUMNS, "staff_pick", "backers_count", "usd_pledged"]
    ].assign(
        name_char_len=3 * truth.name_word_len,
        blurb_char_len=2 * truth.blurb_word_len,
        pledge_per_backer=truth.usd_pledged / truth.backers_count,
        **pd.get_dummies(truth[["category", "country"]], drop_first=True),
    )
    actual = screening.screen_all_columns(spark, str(folder)).toPandas()
    assert dict(zip(actual.feature, actual.n)) == features.count().to_dict()
    assert_ranked(actual.drop(columns="n"), features, truth.label)


def test_ranks_features_within_categories(spark, truth, folder):
    actual = screening.screen_by_category(spark, str(folder)).toPandas()
    assert set(actual.category) == {"art", "games"}
    for category, ranks in actual.groupby("category"):
        rows = truth.dropna().query("category == @category")
        assert set(ranks.n) == {len(rows)}
        features = rows[NUMERIC_COLUMNS].assign(staff_pick_1=rows.staff_pick)
        assert_ranked(ranks.drop(columns=["category", "n"]), features, rows.label)


def test_ranks_vector_dimensions(spark, folder):
    rng = np.random.default_rng(13)
    x = rng.normal(size=(50, 64)).astype(np.float32)
    labels = rng.integers(3, size=50, dtype=np.int32)
    pd.DataFrame(
        {"vec_id": range(50), "embedding": list(x), "label": labels}
    ).to_parquet(folder / "embeddings.parquet")
    actual = screening.screen_vector_dimensions(spark, str(folder)).toPandas()
    for target in range(3):
        assert_ranked(
            actual[actual.target == target].drop(columns="target"),
            dict(enumerate(x.T, 1)),
            labels == target,
        )


def test_centered_classifier_holdout_confusion_counts(spark, awkward_dir, local):
    reports = {
        row.feature: row[1:6]
        for row in screening.screen_holdout_centered(spark, awkward_dir).collect()
    }
    for name, x in zip(local.names, local.x.T):
        y = local.y[~local.screen_train]
        y_pred = centered_predictions(x, local.y, local.screen_train)
        assert reports[name] == pytest.approx(
            (*count_confusion_cells(y, y_pred), (y == y_pred).mean())
        )


def test_saved_model_scores(spark, truth, folder):
    actual = (
        models.score_saved_models(spark, str(folder)).toPandas().sort_values("row_id")
    )
    for model_id, scores in compute_expected_scores(truth).items():
        model_rows = actual[actual.model_id == model_id]
        np.testing.assert_allclose(model_rows.score, scores, atol=1e-12)
        np.testing.assert_array_equal(
            model_rows.prediction, np.where(scores.isna(), np.nan, scores > 0)
        )


def test_saved_model_metrics(spark, truth, folder):
    actual = {
        row.model_id: row[1:]
        for row in models.evaluate_saved_models(spark, str(folder)).collect()
    }
    for model_id, scores in compute_expected_scores(truth).items():
        y, y_pred = truth.label[scores.notna()], scores.dropna() > 0
        metrics = [
            compute_screening_metrics(y, y_pred)[name]
            for name in ("balanced_accuracy", "f1", "bic")
        ]
        expected = (
            scores.isna().sum(),
            *count_confusion_cells(y, y_pred),
            (y == y_pred).mean(),
            *metrics,
        )
        assert actual[model_id] == pytest.approx(expected)


def test_scoring_handles_zero_score_zero_spread_and_zero_weight_null_without_shuffle(
    spark,
):
    terms = [
        (1, "a", 0.0, 10.0, 1.0),
        (1, "b", 0.0, 10.0, 1.0),
        (1, "intercept", 0.0, 1.0, -0.3),
    ]
    terms += [
        (2, "a", 0.5, 0.0, 4.0),
        (3, "b", 0.0, 1.0, 0.0),
        (3, "kind_x", 0.25, 0.5, 1.0),
    ]
    terms_df = create_local_dataframe(
        spark,
        terms,
        "model_id bigint, term string, center double, spread double, weight double",
    )
    df = create_local_dataframe(
        spark,
        [(1, 1.0, 2.0, "x"), (2, 0.0, None, None)],
        "id int, a double, b double, kind string",
    )
    scored_df = SavedModels(terms_df, FeatureSpec(["a", "b"], keep_all=["kind"])).score(
        df, ["id"]
    )
    plan = scored_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    expected = [(0.0, 0), (None, None), (2.0, 1), (-2.0, 0), (1.5, 1), (None, None)]
    assert (
        values(scored_df.orderBy("model_id", "id").select("score", "prediction"))
        == expected
    )


def test_confusion_counts_by_category(spark, truth, folder, log):
    joined = log.merge(truth[["row_id", "category"]], how="left").fillna(
        {"category": ""}
    )
    expected = {
        (model, bool(category), category or None): tuple(
            count_confusion_cells(rows.label, rows.prediction)
        )
        for (model, category), rows in joined.groupby(["model_name", "category"])
    }
    assert {
        row[:3]: row[3:7]
        for row in evaluation.metrics_by_category(spark, str(folder)).collect()
    } == expected


@pytest.mark.usefixtures("log")
def test_attach_label_flags_mislabeled_and_unmatched_predictions(spark, folder):
    labeled_df = evaluation.attach_label(spark, str(folder))
    assert values(labeled_df.where("NOT agrees").select("prediction_id")) == [5]
    assert values(labeled_df.where("NOT matched").select("prediction_id")) == [7]
