"""Evaluate previously trained models using their logged predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions import metrics
from oddsmith.functions.numbers import round_score
from oddsmith.operators import evaluation, tables
from oddsmith.operators.leaderboards import build_leaderboard, summarize_counts
from oddsmith.plans import campaigns
from oddsmith.sources.tables import read_table

_MODEL_KEYS = ["model_name"]


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix, as counts and normalized by true class."""
    return evaluation.confusion_matrix(
        _compute_confusion_counts(spark, data_dir), _MODEL_KEYS
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion counts, accuracy and the seven screening metrics for each model and fold."""
    return _compute_confusion_counts(spark, data_dir, "fold").select(
        "*",
        metrics.total().alias("n"),
        metrics.accuracy().alias("accuracy"),
        round_score(metrics.accuracy(), 2).alias("accuracy_2"),
        *metrics.metric_columns(
            "sensitivity", "specificity", "ppv", "npv", "balanced_accuracy", "f1", "bic"
        ),
    )


def log_loss_bic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's log loss on hard predictions and on probabilities, along with its ``bic``."""
    return evaluation.log_losses(
        read_table(spark, data_dir, "predictions"), _MODEL_KEYS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages."""
    return evaluation.classification_report(
        _compute_confusion_counts(spark, data_dir), _MODEL_KEYS
    )


def custom_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model with two built-in and three custom scorers."""
    scorers = {
        "balanced_accuracy": "balanced_accuracy",
        "f1": "f1",
        "npv": metrics.npv(),
        "bic_20": metrics.bic(parameters=20),
        "informedness": metrics.sensitivity() + metrics.specificity() - 1,
    }
    return evaluation.apply_scorers(
        read_table(spark, data_dir, "predictions"), scorers, _MODEL_KEYS
    )


def metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion counts, accuracy and balanced accuracy for each model and parent category."""
    categories = read_table(spark, data_dir, "campaigns").select(
        "row_id", campaigns.category()
    )
    counts = evaluation.counts_by_attribute(
        read_table(spark, data_dir, "predictions"), categories, "row_id", _MODEL_KEYS
    )
    return counts.select("*", *metrics.metric_columns("accuracy", "balanced_accuracy"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models on each screening metric using out-of-fold predictions, with error margins."""
    summary = summarize_counts(
        _compute_confusion_counts(spark, data_dir, "fold").where("fold IS NOT NULL"),
        _MODEL_KEYS,
    )
    return build_leaderboard(summary, "model_name").select(
        "metric", "model_name", "folds", "mean", "error", "rank"
    )


def attach_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join predictions to campaigns to validate each ``logged_label`` against the campaign's ``label``.

    ``matched`` indicates whether a campaign record was found. ``agrees`` is null if either label is null.
    """
    prediction_log = read_table(spark, data_dir, "predictions")
    predictions_df = prediction_log.selectExpr(
        "prediction_id", "model_name", "row_id", "prediction", "label AS logged_label"
    )
    labels_df = read_table(spark, data_dir, "campaigns").select(
        "row_id", campaigns.label()
    )
    joined_df = tables.attach_label(
        predictions_df, labels_df, "row_id", row_key="prediction_id", flag="matched"
    )
    return joined_df.withColumn("agrees", F.col("logged_label") == F.col("label"))


def _compute_confusion_counts(
    spark: SparkSession, data_dir: str, *group_cols: str
) -> DataFrame:
    return evaluation.confusion_counts(
        read_table(spark, data_dir, "predictions"), [*_MODEL_KEYS, *group_cols]
    )
