"""Tests for the physical plan and Spark job properties that determine scalability."""

import re
import uuid

import pytest

from oddsmith.operators import screening as operators
from oddsmith.operators.balanced_screening import fit_balanced_rules
from oddsmith.operators.tuning import parameter_grid
from oddsmith.plans import campaigns
from oddsmith.queries import evaluation, features, models, scores, screening, splits
from oddsmith.sources.tables import CAMPAIGN_COLUMNS


@pytest.fixture
def plan_of(spark, data_dir, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "2000")
    return (
        lambda query: query(spark, data_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def count_spark_jobs(spark, action) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def make_labelled_rows(spark, n_features: int, n_folds: int):
    return spark.range(600, numPartitions=4).selectExpr(
        f"array_repeat(double(id % 7), {n_features}) AS features",
        "int(id % 7 + id % 11 > 8) AS label",
        f"int(id % {n_folds}) AS fold",
    )


def test_cleaning_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(features.clean_campaigns)
    assert "PushedFilters: [In(state, [failed,successful])]" in plan
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert set(scanned_columns) == {"row_id", *CAMPAIGN_COLUMNS} - {
        "backers_count",
        "usd_pledged",
    }
    assert plan.count("from_json") == 1


@pytest.mark.parametrize(
    "query",
    [
        features.clean_campaigns,
        features.prepare_features,
        features.unpivot_features,
        splits.holdout_split,
        splits.holdout_split_approx,
        splits.stratified_folds,
        models.pca_logreg,
    ],
)
def test_encoding_splitting_and_prediction_avoid_shuffles_and_python_udfs(
    plan_of, query
):
    assert not re.search(r"\bExchange |Window|Sort |Python|Arrow", plan_of(query))


def test_holdout_split_prunes_blurb_and_category_columns(plan_of, monkeypatch):
    monkeypatch.setattr(campaigns, "materialize", lambda df: df)
    assert not re.search("blurb|category", plan_of(splits.holdout_split))


def test_all_metrics_share_one_aggregation(plan_of):
    plan = plan_of(evaluation.binary_metrics)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize(
    "query",
    [
        models.score_saved_models,
        screening.screen_vector_dimensions,
        evaluation.metrics_by_category,
        scores.metric_leaderboard,
    ],
)
def test_no_cross_join_and_no_single_partition(plan_of, query):
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan_of(query))


@pytest.mark.parametrize("rules", [operators.fit_centered_rules, fit_balanced_rules])
def test_screening_job_count_does_not_scale_with_features_or_folds(spark, rules):
    def make_screening_action(n_features: int, n_folds: int):
        points_df = operators.explode_to_points(
            make_labelled_rows(spark, n_features, n_folds), "features"
        )
        return lambda: operators.held_out_confusion_counts(
            points_df, rules(points_df, ["position"]), ["position"]
        ).collect()

    assert (
        count_spark_jobs(spark, make_screening_action(60, 15))
        <= count_spark_jobs(spark, make_screening_action(1, 2)) + 1
    )


def test_queries_unpersist_cached_dataframes(spark, awkward_dir):
    spark.catalog.clearCache()
    for query in (models.cross_validate_logreg, scores.upsert_scores):
        query(spark, awkward_dir)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
