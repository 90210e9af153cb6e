"""Aggregate a log of per-fold results into the score table, keeping the latest run per study and feature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.operators.leaderboards import summarize_folds
from oddsmith.operators.tables import get_latest_per_key
from oddsmith.plans.campaigns import SCREENING_FOLDS
from oddsmith.sources.stored import KeyedTable

SCORE_KEY = ("study_id", "feature")
RUN_KEY = (*SCORE_KEY, "run_no")


def summarize_runs(fold_log: DataFrame) -> DataFrame:
    """Deduplicate folds and aggregate them into one row per run. ``fold_log`` may be a streaming DataFrame."""
    folds = fold_log.dropDuplicates([*RUN_KEY, "fold"])
    # Deduplication spreads a run's few folds across partitions, so partial aggregation would barely reduce
    # the row count while making rows much wider. Repartition by run first.
    return summarize_folds(folds.repartition(*RUN_KEY), RUN_KEY)


def filter_complete_runs(runs: DataFrame) -> DataFrame:
    """Keep runs with exactly 15 folds. Scores from other fold counts are not comparable."""
    return runs.where(F.col("folds") == SCREENING_FOLDS).drop("folds")


def get_latest_scores(runs: DataFrame) -> DataFrame:
    """Return the complete run with the highest ``run_no`` for each study and feature."""
    return get_latest_per_key(filter_complete_runs(runs), SCORE_KEY, ["run_no"])


def open_score_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the score table. Upserts keep the highest ``run_no`` per key, regardless of merge order."""
    return KeyedTable(spark, path, SCORE_KEY, newest_by=["run_no"])
