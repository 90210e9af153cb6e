"""Streaming jobs that compute metrics and feature scores from the prediction and fold logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.execution import cached, prepare_lookup_table
from oddsmith.functions.metrics import metric_columns
from oddsmith.operators.evaluation import confusion_counts
from oddsmith.plans.campaigns import SCREENING_FOLDS
from oddsmith.plans.score_log import (
    RUN_KEY,
    SCORE_KEY,
    get_latest_scores,
    summarize_runs,
)
from oddsmith.sources.stored import KeyedTable
from oddsmith.streaming.job import StreamingJob


class DailyMetrics(StreamingJob):
    """Maintains confusion counts and metrics per model and day. Late predictions update the day they were scored."""

    output_mode = "update"

    def __init__(self, predictions: DataFrame, output_folder: str):
        keys = ["model_name", "day"]
        counts_df = confusion_counts(
            predictions.withColumn("day", F.to_date("scored_at")), keys
        )
        metrics_df = counts_df.select(
            "*", *metric_columns("accuracy", "sensitivity", "specificity", "f1")
        )
        super().__init__(metrics_df, output_folder)
        self.metrics = KeyedTable(self.spark, f"{output_folder}/metrics", keys)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.metrics.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.metrics.read()


class StreamingFeatureScores(StreamingJob):
    """Upserts a feature's scores when a run's 15th fold arrives. Incomplete runs stay in Spark's state store."""

    output_mode = "update"

    def __init__(self, fold_log: DataFrame, output_folder: str):
        super().__init__(
            summarize_runs(fold_log).where(F.col("folds") >= SCREENING_FOLDS),
            output_folder,
        )
        self.runs = KeyedTable(self.spark, f"{output_folder}/runs", RUN_KEY)
        self.scores = KeyedTable(self.spark, f"{output_folder}/scores", SCORE_KEY)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.runs.upsert(batch_df)
            affected_keys = prepare_lookup_table(batch_df.select(*SCORE_KEY).distinct())
        # A 16th fold invalidates a run that may already be published, so revert to an earlier run or delete the row.
        self.scores.upsert(
            get_latest_scores(self.runs.read(affected_keys)), replacing=affected_keys
        )

    def result(self) -> DataFrame:
        return self.scores.read()
