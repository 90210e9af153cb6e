"""Univariate feature screening: rank features by how well each predicts the label on its own."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.operators.evaluation import CONFUSION_CELLS
from oddsmith.operators.leaderboards import SUMMARY_COLUMNS, build_leaderboard, rank
from oddsmith.operators.screening import screen_one_vs_rest
from oddsmith.plans import screening
from oddsmith.plans.campaigns import FEATURE_SPEC, SCREENING_FOLDS
from oddsmith.plans.screening import BALANCED, CENTERED
from oddsmith.queries.inputs import load_campaign_study, load_valid_embeddings
from oddsmith.sources.filesystem import create_scratch_folder
from oddsmith.sources.stored import KeyedTable
from oddsmith.sources.tables import read_table


def screen_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven cross-validated metrics per feature, using the feature's mean as the decision threshold."""
    return screening.cross_validate_features(
        load_campaign_study(spark, data_dir), CENTERED
    )


def feature_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features as univariate predictors of success on each of the seven metrics."""
    return build_leaderboard(screen_centered(spark, data_dir), "feature").select(
        "metric", "feature", "mean", "error", "rank"
    )


def screen_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven cross-validated metrics per feature, using class-balanced logistic regression."""
    return screening.cross_validate_features(
        load_campaign_study(spark, data_dir), BALANCED
    )


def screen_balanced_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class-balanced model coefficients per feature and fold, showing effect direction and stability."""
    return screening.fit_balanced_coefficients(load_campaign_study(spark, data_dir))


def screen_holdout_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a centered classifier per feature on 30% of rows; return holdout accuracy, confusion counts and rates."""
    return screening.compute_holdout_scores(
        load_campaign_study(spark, data_dir), CENTERED
    ).drop("test_rows")


def screen_holdout_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced model per feature on 30% of rows; return holdout accuracy and confusion matrix rates."""
    return screening.compute_holdout_scores(
        load_campaign_study(spark, data_dir), BALANCED
    ).drop(*CONFUSION_CELLS)


def screen_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all columns to detect target leakage and find unused columns worth adding as features."""
    return screening.rank_all_columns(read_table(spark, data_dir, "campaigns"))


def screen_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features within each parent category."""
    return screening.rank_within_categories(load_campaign_study(spark, data_dir))


def screen_vector_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank embedding dimensions by one-vs-rest classification performance for each label."""
    return screen_one_vs_rest(
        load_valid_embeddings(spark, data_dir), "vec_id", SCREENING_FOLDS
    ).select(
        "target",
        (F.col("position") + 1).alias("dimension"),
        "mean",
        "spread",
        rank("mean", ["position"], ["target"]).alias("rank"),
    )


def resume_screening(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Screen incrementally in three runs: the numeric features, the remaining features, then a no-op rerun."""
    study = load_campaign_study(spark, data_dir)
    score_table = KeyedTable(
        spark, output or create_scratch_folder(spark, "scores"), ["feature"]
    )
    for run_no, stop_after in enumerate((len(FEATURE_SPEC.numeric), None, None), 1):
        screening.screen_missing_features(
            study, CENTERED, score_table, run_no, stop_after=stop_after
        )
    return screening.read_current_scores(score_table, study).select(
        "feature", "written_by", *SUMMARY_COLUMNS
    )
