"""PCA queries over campaign features and arbitrary vector tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.execution import create_local_dataframe
from oddsmith.operators.pca import (
    fit_truncated_pca,
    fit_pca,
    top_loadings,
    with_scatter_axes,
)
from oddsmith.plans.classifier import COMPONENTS
from oddsmith.plans.component_space import ComponentSpace, update_saved_space
from oddsmith.plans.jobs import REPORTED_COMPONENT
from oddsmith.queries.inputs import (
    VECTOR_WIDTH,
    load_campaign_study,
    load_new_campaigns,
    load_valid_embeddings,
)
from oddsmith.sources.filesystem import create_scratch_folder


def pca_variance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual and cumulative explained variance for each component."""
    return fit_pca(load_campaign_study(spark, data_dir).model_rows).variance_curve(
        spark
    )


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's feature loadings, ranked by magnitude."""
    study = load_campaign_study(spark, data_dir)
    return fit_pca(study.model_rows).loadings(spark, study.encoder.names)


def pca_top_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten features with the largest absolute loadings on the second component."""
    return top_loadings(pca_loadings(spark, data_dir), REPORTED_COMPONENT)


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model row's label and scores on all components. The first two are the scatter plot axes."""
    model_rows = load_campaign_study(spark, data_dir).model_rows
    return with_scatter_axes(
        fit_pca(model_rows).project(model_rows), ["row_id", "label"]
    )


def pca_project_new_campaigns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Project new campaigns onto the top 20 components of the saved PCA model, without refitting."""
    space = ComponentSpace.load(spark, _save_pca_model(spark, data_dir, output))
    return with_scatter_axes(
        space.project(load_new_campaigns(spark, data_dir), COMPONENTS),
        ["row_id", "label"],
    )


def incremental_pca(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the saved PCA model with new finished campaigns and return its explained variance curve."""
    path = _save_pca_model(spark, data_dir, output)
    pca = update_saved_space(
        spark, path, load_new_campaigns(spark, data_dir), "new_campaigns"
    ).pca
    row_count = F.lit(pca.n).cast("bigint").alias("n")
    return pca.variance_curve(spark).select(
        "component", row_count, "variance", "ratio", "cumulative"
    )


def pca_vectors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loadings and variance for the embeddings' top 20 components, one row per component and dimension."""
    pca = fit_truncated_pca(
        load_valid_embeddings(spark, data_dir), COMPONENTS, VECTOR_WIDTH
    )
    loading_rows = [
        (component, dimension, loading, variance)
        for component, (axis, variance) in enumerate(zip(pca.axes, pca.variances), 1)
        for dimension, loading in enumerate(axis, 1)
    ]
    return create_local_dataframe(
        spark,
        loading_rows,
        "component int, dimension int, loading double, variance double",
    )


def _save_pca_model(spark: SparkSession, data_dir: str, output: str | None) -> str:
    path = output or create_scratch_folder(spark, "components")
    ComponentSpace.fit(load_campaign_study(spark, data_dir)).save(spark, path)
    return path
