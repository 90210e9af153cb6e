"""Streaming jobs that run until all available data in their source table is processed."""

from pyspark.sql import DataFrame, SparkSession

from oddsmith.queries.inputs import fit_campaign_encoder
from oddsmith.sources.filesystem import create_scratch_folder
from oddsmith.sources.tables import read_table, stream_table
from oddsmith.streaming.campaigns import (
    LatestScores,
    StreamingModelTrainer,
    StreamingScaler,
)
from oddsmith.streaming.logs import DailyMetrics, StreamingFeatureScores


def stream_feature_scaler(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the feature list, means and standard deviations as campaign records arrive."""
    stream = stream_table(spark, data_dir, "campaigns")
    return StreamingScaler(
        stream, output or create_scratch_folder(spark, "scaler")
    ).catch_up()


def stream_score_campaigns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the latest record of each new campaign with every saved model."""
    stream = stream_table(spark, data_dir, "new_campaigns")
    terms_df = read_table(spark, data_dir, "model_terms")
    return LatestScores(
        stream, terms_df, output or create_scratch_folder(spark, "latest")
    ).catch_up()


def stream_refit_logreg(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit a model as new campaign outcomes arrive, using the study's scaling, and return its coefficients."""
    stream = stream_table(spark, data_dir, "new_campaigns")
    encoder = fit_campaign_encoder(spark, data_dir)
    return StreamingModelTrainer(
        stream, encoder, output or create_scratch_folder(spark, "refit")
    ).catch_up()


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each model's daily confusion counts and metrics as predictions are logged."""
    stream = stream_table(spark, data_dir, "predictions")
    return DailyMetrics(
        stream, output or create_scratch_folder(spark, "daily")
    ).catch_up()


def stream_upsert_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each run into the score table once all of its folds are logged."""
    stream = stream_table(spark, data_dir, "fold_scores")
    return StreamingFeatureScores(
        stream, output or create_scratch_folder(spark, "scores")
    ).catch_up()
