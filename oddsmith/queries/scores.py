"""Run summaries, the score table and leaderboards built from the cross-validation log."""

from pyspark.sql import DataFrame, SparkSession

from oddsmith.execution import cached
from oddsmith.operators.leaderboards import build_large_leaderboard
from oddsmith.plans import score_log
from oddsmith.sources.filesystem import create_scratch_folder
from oddsmith.sources.tables import read_table


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and spread of each metric for every logged run, including incomplete runs."""
    return score_log.summarize_runs(read_table(spark, data_dir, "fold_scores"))


def upsert_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert complete runs into the score table, initial runs before reruns, and return the table."""
    score_table = score_log.open_score_table(
        spark, output or create_scratch_folder(spark, "scores")
    )
    with cached(
        score_log.filter_complete_runs(fold_summary(spark, data_dir))
    ) as runs_df:
        score_table.upsert(runs_df.where("run_no = 1"))
        score_table.upsert(runs_df.where("run_no != 1"))
    return score_table.read()


def metric_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features per study and metric by their latest complete run, and include error bar widths."""
    ranked_df = build_large_leaderboard(
        score_log.get_latest_scores(fold_summary(spark, data_dir)),
        "feature",
        ["study_id"],
    )
    return ranked_df.select("study_id", "metric", "feature", "mean", "error", "rank")
