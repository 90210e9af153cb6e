"""Univariate feature screening: rank campaign attributes by how well each predicts success."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.execution import create_local_dataframe, materialize, spread
from oddsmith.functions.columns import indicator
from oddsmith.functions.vectors import name_at
from oddsmith.operators import screening
from oddsmith.operators.balanced_screening import (
    fit_balanced_models,
    fit_balanced_rules,
)
from oddsmith.operators.encoding import Feature, FeatureSpec
from oddsmith.operators.leaderboards import rank, summarize_counts
from oddsmith.operators.splits import TEST, assign_stratified_folds
from oddsmith.plans import campaigns
from oddsmith.plans.campaigns import (
    LEAKAGE_COLUMNS,
    FEATURE_SPEC,
    SCREENING_FOLDS,
    Study,
)
from oddsmith.sources.stored import KeyedTable

log = logging.getLogger(__name__)

_FEATURE_KEYS = ["position"]


@dataclass(frozen=True)
class ScreeningMethod:
    """A single-feature classifier type: the function that fits its rules and whether to standardize its inputs."""

    name: str
    rules: Callable[..., DataFrame]
    standardize: bool


# The centered classifier is scale-invariant, and raw integer values let it resolve ties exactly.
CENTERED = ScreeningMethod("centered", screening.fit_centered_rules, standardize=False)
BALANCED = ScreeningMethod("balanced", fit_balanced_rules, standardize=True)


def cross_validate_features(
    study: Study, method: ScreeningMethod, features: Sequence[Feature] | None = None
) -> DataFrame:
    """Return the mean and spread of seven metrics over 15 held-out folds for each ``feature`` (default: all)."""
    features = study.encoder.features if features is None else features
    points = _aggregate_points(study.screening_rows, method, features)
    counts = screening.held_out_confusion_counts(
        points, method.rules(points, _FEATURE_KEYS), _FEATURE_KEYS
    )
    return _with_feature_names(
        summarize_counts(counts, _FEATURE_KEYS).drop("folds"),
        [feature.name for feature in features],
    )


def compute_holdout_scores(study: Study, method: ScreeningMethod) -> DataFrame:
    """Train a model per ``feature`` on 30% of the rows and evaluate it on the remaining 70%."""
    points = _aggregate_points(
        study.model_rows.withColumn("fold", study.splits.screening),
        method,
        study.encoder.features,
    )
    counts = screening.held_out_confusion_counts(
        points, method.rules(points, _FEATURE_KEYS, [TEST]), _FEATURE_KEYS
    )
    return _with_feature_names(
        screening.holdout_report(counts, _FEATURE_KEYS), study.encoder.names
    )


def fit_balanced_coefficients(study: Study) -> DataFrame:
    """Return the balanced model's ``slope`` and ``intercept`` for each ``feature`` and held-out ``fold``."""
    points = _aggregate_points(study.screening_rows, BALANCED, study.encoder.features)
    return _with_feature_names(
        fit_balanced_models(points, _FEATURE_KEYS), study.encoder.names
    )


def screen_missing_features(
    study: Study,
    method: ScreeningMethod,
    score_table: KeyedTable,
    run_no: int,
    batch_size: int = 64,
    stop_after: int | None = None,
) -> list[str]:
    """Score features missing from ``score_table``, setting ``written_by`` to ``run_no``, and return their names.

    Scores are upserted atomically, ``batch_size`` features at a time, so an interrupted run loses at most
    the current batch. ``stop_after`` limits the number of features screened. Existing rows are reused only
    if ``scored_on`` matches the study's digest.
    """
    existing_rows = (
        read_current_scores(score_table, study).select("feature").collect()
        if score_table.exists()
        else []
    )
    scored_names = {row.feature for row in existing_rows}
    missing_features = [
        feature
        for feature in study.encoder.features
        if feature.name not in scored_names
    ][:stop_after]
    log.info(
        "%d features are stored, and %d will be screened.",
        len(scored_names),
        len(missing_features),
    )
    for offset in range(0, len(missing_features), batch_size):
        batch_scores = cross_validate_features(
            study, method, missing_features[offset : offset + batch_size]
        )
        score_table.upsert(
            batch_scores.withColumns(
                {"written_by": F.lit(run_no), "scored_on": F.lit(study.digest)}
            )
        )
    return [feature.name for feature in missing_features]


def rescreen_features(
    study: Study, method: ScreeningMethod, score_table: KeyedTable
) -> DataFrame:
    """Screen all features, upsert the results into ``score_table``, and return the stored scores."""
    score_table.upsert(
        cross_validate_features(study, method).withColumn(
            "scored_on", F.lit(study.digest)
        )
    )
    return read_current_scores(score_table, study)


def read_current_scores(score_table: KeyedTable, study: Study) -> DataFrame:
    """Read the scores whose ``scored_on`` matches the digest of ``study``."""
    return (
        score_table.read().where(F.col("scored_on") == study.digest).drop("scored_on")
    )


def rank_all_columns(records: DataFrame) -> DataFrame:
    """Rank attributes by balanced accuracy, including those the study drops or does not use.

    A score near 1 indicates target leakage. Each column is evaluated on all rows where it is not null.
    """
    optional_cols = [*campaigns.char_length_columns(), campaigns.pledge_per_backer()]
    cleaned_df = materialize(
        campaigns.prepare_finished_campaigns(
            spread(records), "row_id", *LEAKAGE_COLUMNS, *optional_cols
        )
    )
    categorical_cols = ("category", "country")
    numeric_cols = [
        name
        for name in cleaned_df.columns
        if name not in ("row_id", "label", *categorical_cols)
    ]
    encoder = FeatureSpec(numeric_cols, drop_first=categorical_cols).fit(cleaned_df)

    points = _aggregate_points(
        assign_stratified_folds(cleaned_df, "row_id", SCREENING_FOLDS),
        CENTERED,
        encoder.features,
    )
    names_df = create_local_dataframe(
        records.sparkSession, enumerate(encoder.names), "position int, feature string"
    )
    return names_df.join(
        screening.centered_balanced_accuracy(points, _FEATURE_KEYS), "position", "left"
    ).select(
        "feature",
        F.zeroifnull("n").alias("n"),
        "mean",
        "spread",
        rank("mean", ["feature"]).alias("rank"),
    )


def rank_within_categories(study: Study) -> DataFrame:
    """Rank the attributes within each category that has at least one row of each class per fold."""
    df = study.model_rows.where(F.col("category").isNotNull())
    values = F.array(
        *(F.col(name).cast("double") for name in FEATURE_SPEC.numeric),
        indicator("staff_pick", "1")
    )
    points = screening.explode_to_points(
        assign_stratified_folds(df, "row_id", SCREENING_FOLDS, ["category"]),
        values,
        ["category"],
    )
    summary = screening.centered_balanced_accuracy(points, ["category", "position"])
    eligible_df = summary.where(
        F.expr("least(positives, n - positives)") >= SCREENING_FOLDS
    )
    return _with_feature_names(
        eligible_df, [*FEATURE_SPEC.numeric, "staff_pick_1"]
    ).select(
        "category",
        "feature",
        "n",
        "mean",
        "spread",
        rank("mean", ["feature"], ["category"]).alias("rank"),
    )


def _aggregate_points(
    df: DataFrame, method: ScreeningMethod, features: Sequence[Feature]
) -> DataFrame:
    """Aggregate duplicate points in one pass over ``df``. Most features are low-cardinality, so the result is small."""
    values = F.array(*(F.expr(feature.sql(method.standardize)) for feature in features))
    return materialize(
        screening.aggregate_duplicate_points(
            screening.explode_to_points(df, values), _FEATURE_KEYS
        )
    )


def _with_feature_names(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "position", name_at("position", feature_names)
    ).withColumnRenamed("position", "feature")
