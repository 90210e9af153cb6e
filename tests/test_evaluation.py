"""Tests for scorers, fold summaries and leaderboards against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from oddsmith.execution import create_local_dataframe
from oddsmith.functions import metrics
from oddsmith.operators import evaluation, leaderboards
from oddsmith.queries import scores, scores_sql
from tests.awkward_tables import NAN
from tests.comparing import assert_matches_sql, values


@pytest.fixture
def predictions(spark):
    pairs = [(0, 0), (0, 0), (0, 0), (1, 0), (1, 1), (None, 1), (1, -1)]
    return create_local_dataframe(spark, pairs, "label int, prediction int")


def test_confusion_matrix_includes_zero_count_cells(predictions):
    matrix_df = evaluation.confusion_matrix(evaluation.confusion_counts(predictions))
    assert values(matrix_df) == [
        (0, 0, 3, 1.0),
        (0, 1, 0, 0.0),
        (1, 0, 1, 0.5),
        (1, 1, 1, 0.5),
    ]


def test_classification_report_omits_absent_class(predictions):
    report_df = evaluation.classification_report(
        evaluation.confusion_counts(predictions.where("label = 0"))
    )
    perfect_metrics = (1.0, 1.0, 1.0, 3)
    averages = [("macro avg", *perfect_metrics), ("weighted avg", *perfect_metrics)]
    assert values(report_df) == [
        ("0", *perfect_metrics),
        ("accuracy", None, None, 1.0, 3),
        *averages,
    ]


def test_classification_report_is_empty_without_labelled_rows(predictions):
    counts_df = evaluation.confusion_counts(predictions.where("label IS NULL"))
    assert values(evaluation.classification_report(counts_df)) == []


def test_scorers_accept_metric_names_or_expressions(predictions):
    scorers = {
        "recall": "sensitivity",
        "cost": 5 * F.col("fn") + F.col("fp"),
        "odds": F.try_divide("tp", "fp"),
    }
    assert values(evaluation.apply_scorers(predictions, scorers)) == [
        ("recall", 0.5),
        ("cost", 5.0),
        ("odds", None),
    ]
    lift = {"lift": metrics.ppv() / F.avg("label")}
    assert values(evaluation.apply_scorers(predictions, lift)) == [("lift", 2.5)]
    with pytest.raises(ValueError, match="Unknown metric 'f2'"):
        evaluation.apply_scorers(predictions, {"mine": "f2"})


def test_summary_is_null_if_any_fold_is_null_or_nan(spark):
    folds_df = create_local_dataframe(
        spark,
        [(1, 0.4), (1, 0.6), (2, 0.4), (2, None), (3, NAN), (4, 0.7)],
        "run int, f1 double",
    )
    assert sorted(values(leaderboards.summarize_folds(folds_df, ["run"], ["f1"]))) == [
        (1, 2, 0.5, pytest.approx(0.2)),
        (2, 2, None, None),
        (3, 1, None, None),
        (4, 1, 0.7, 0.0),
    ]


def test_floating_point_noise_does_not_break_ties(spark):
    means = {"a": None, "c": 0.1 + 0.2, "b": 0.3, "B": 0.3, "d": 0.4}
    df = create_local_dataframe(spark, means.items(), "name string, mean double")
    ranked_df = df.withColumn("rank", leaderboards.rank("mean", ["name"]))
    assert values(ranked_df.orderBy("rank").select("name")) == ["d", "B", "b", "c", "a"]


def test_leaderboards_too_large_for_one_task_match_reference_sql(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(leaderboards, "MAX_ENTRANTS_PER_TASK", 2)
    assert_matches_sql(
        scores.metric_leaderboard(spark, awkward_dir),
        scores_sql.STUDY_LEADERBOARDS,
        awkward_dir,
    )
