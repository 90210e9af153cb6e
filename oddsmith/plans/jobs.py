"""End-to-end jobs. Each reads a folder of CSV exports and writes its results under an output folder.

``max_files`` limits a job to the first CSV files by name. Every job also writes the file report, the
quarantined records and the rows excluded for null features. Jobs may share an output folder, and a rerun
on unchanged files reuses all completed stages.
"""

from dataclasses import asdict
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.execution import in_parallel
from oddsmith.operators.embedding import embed
from oddsmith.operators.encoding import Encoder
from oddsmith.operators.layout import LayoutSpec
from oddsmith.operators.leaderboards import build_leaderboard
from oddsmith.operators.pca import Pca, fit_pca, top_loadings, with_scatter_axes
from oddsmith.operators.splits import TEST
from oddsmith.operators.tuning import get_best_candidate, component_sweep
from oddsmith.plans.campaigns import Study
from oddsmith.plans.classifier import COMPONENTS, SuccessClassifier, tune
from oddsmith.plans.exports import ExportLoader
from oddsmith.plans.screening import (
    BALANCED,
    CENTERED,
    ScreeningMethod,
    cross_validate_features,
    compute_holdout_scores,
    rescreen_features,
)
from oddsmith.sources.stages import StageCache, fingerprint
from oddsmith.sources.stored import KeyedTable

# The principal component whose top loadings are reported.
REPORTED_COMPONENT = 2


def feature_table_job(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    max_files: int | None = None,
) -> tuple[DataFrame, Encoder]:
    """Write the standardized feature table and its encoder, and return both."""
    loader = ExportLoader(spark, input_folder, output_folder, max_files)
    study = loader.study()
    return loader.feature_table(study), study.encoder


def embedding_job(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    max_files: int | None = None,
    spec: LayoutSpec = LayoutSpec(),
) -> DataFrame:
    """Compute a 2D embedding of finished campaigns, returning ``row_id``, ``label``, ``umap1`` and ``umap2``."""
    loader = ExportLoader(spark, input_folder, output_folder, max_files)
    study = loader.study()
    features_df = study.model_rows.select("row_id", "label", "features")
    stages = StageCache(spark, output_folder, fingerprint(loader.stages.inputs, spec))
    embedding, _ = in_parallel(
        spark,
        lambda: stages.table(
            "embedding",
            lambda: embed(features_df, "row_id", stages.path("layout"), spec),
        ),
        lambda: loader.feature_table(study),
    )
    return embedding


def screening_job(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    max_files: int | None = None,
    method: ScreeningMethod = CENTERED,
) -> DataFrame:
    """Screen every feature and return the seven leaderboards. Also writes holdout and cross-validation scores."""
    loader = ExportLoader(spark, input_folder, output_folder, max_files)
    study, stages = loader.study(), loader.stages

    def compute_leaderboards() -> DataFrame:
        scores = rescreen_features(
            study,
            method,
            KeyedTable(spark, stages.path(f"{method.name}_scores"), ["feature"]),
        )
        return build_leaderboard(scores, "feature").select(
            "metric", "feature", "mean", "error", "rank"
        )

    leaderboards, _ = in_parallel(
        spark,
        lambda: stages.table(f"{method.name}_leaderboards", compute_leaderboards),
        lambda: stages.table(
            f"{method.name}_holdout", lambda: compute_holdout_scores(study, method)
        ),
    )
    return leaderboards


def pca_job(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    max_files: int | None = None,
) -> DataFrame:
    """Run PCA, tune and train the classifier, and screen each feature.

    Writes the full results and returns summary metrics with columns ``section``, ``item`` and ``value``.
    """
    loader = ExportLoader(spark, input_folder, output_folder, max_files)
    study, stages = loader.study(), loader.stages
    steps = (
        partial(step, study, stages)
        for step in (
            _run_decomposition,
            _train_final_model,
            _run_tuning,
            _run_screening,
        )
    )
    return reduce(
        DataFrame.unionByName, chain.from_iterable(in_parallel(spark, *steps))
    )


def _run_decomposition(study: Study, stages: StageCache) -> list[DataFrame]:
    pca = Pca.from_dict(
        stages.document("components", lambda: fit_pca(study.model_rows).to_dict())
    )
    stages.table(
        "component_scores",
        lambda: with_scatter_axes(pca.project(study.model_rows), ["row_id", "label"]),
    )
    variance_curve = stages.table(
        "variance_curve", lambda: pca.variance_curve(stages.spark)
    )
    loadings = stages.table(
        "loadings", lambda: pca.loadings(stages.spark, study.encoder.names)
    )
    return [
        _to_summary_rows("variance", variance_curve, F.col("component"), "cumulative"),
        _to_summary_rows(
            "loading",
            top_loadings(loadings, REPORTED_COMPONENT),
            F.col("feature"),
            "loading",
        ),
    ]


def _train_final_model(study: Study, stages: StageCache) -> list[DataFrame]:
    """Train and evaluate the fixed-hyperparameter classifier and a default model with the same component count."""
    sweep = stages.table(
        "component_sweep", lambda: component_sweep(study.split_rows, [COMPONENTS])
    )
    model_state = stages.document(
        "final_model", lambda: SuccessClassifier.train(study).to_dict()
    )
    report = stages.table(
        "class_report", lambda: SuccessClassifier.from_dict(model_state).report(study)
    )
    test_metrics = report.where(F.col("split") == TEST).unpivot(
        "label", ["precision", "recall", "f1"], "score", "value"
    )
    return [
        _to_summary_rows("sweep", sweep, F.col("n_components"), "test_accuracy"),
        _to_summary_rows(
            "final",
            report.where("label = 1"),
            F.concat("split", F.lit("_accuracy")),
            "accuracy",
        ),
        _to_summary_rows(
            "report", test_metrics, F.concat_ws("_", "score", "label"), "value"
        ),
    ]


def _run_tuning(study: Study, stages: StageCache) -> list[DataFrame]:
    grid_results = stages.table("grid_results", lambda: tune(study, stages.folder))
    stages.document(
        "best_parameters", lambda: asdict(get_best_candidate(grid_results)[0])
    )
    return [
        _to_summary_rows(
            "grid",
            grid_results.where("rank = 1"),
            F.lit("best_accuracy"),
            "mean_accuracy",
        )
    ]


def _run_screening(study: Study, stages: StageCache) -> list[DataFrame]:
    scores = stages.table(
        "feature_scores", lambda: cross_validate_features(study, BALANCED)
    )
    return [
        _to_summary_rows(
            "screening", scores, F.col("feature"), "test_balanced_accuracy"
        )
    ]


def _to_summary_rows(
    section: str, df: DataFrame, item_col: Column, value_col: str
) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        item_col.cast("string").alias("item"),
        F.col(value_col).alias("value"),
    )
