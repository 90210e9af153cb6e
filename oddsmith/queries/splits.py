"""Holdout splits, cross-validation folds and class weights for the study."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.execution import in_parallel
from oddsmith.operators import splits as operators
from oddsmith.operators.splits import TRAIN
from oddsmith.plans import campaigns
from oddsmith.plans.campaigns import Splits
from oddsmith.sources.tables import read_table


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign model rows to train or test in two exact splits: 70% train for modeling, 30% train for screening."""
    splits = Splits.of(read_table(spark, data_dir, "campaigns"))
    main_split, screening_split = in_parallel(
        spark, lambda: splits.main, lambda: splits.screening
    )
    return splits.keys.withColumns(
        {"main_split": main_split, "screen_split": screening_split}
    )


def holdout_split_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split roughly 70/30 by hash, which needs no row count and keeps assignments stable as the data grows."""
    split_column = operators.stable_hash_split(
        "row_id", campaigns.MAIN_TEST_SHARE, campaigns.SEED
    )
    finished_df = campaigns.filter_finished(read_table(spark, data_dir, "campaigns"))
    return finished_df.select("row_id", campaigns.label(), split_column.alias("split"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each model row to one of 15 screening folds, and each training row to one of 5 tuning folds."""
    splits = Splits.of(read_table(spark, data_dir, "campaigns"))
    screening_folds, tuning_folds = in_parallel(
        spark, lambda: splits.screening_folds, lambda: splits.tuning_folds
    )
    folds_df = tuning_folds.assign(
        screening_folds.assign(splits.keys, "fold_15"), "fold_5"
    )
    return folds_df.withColumn("fold_5", F.when(splits.main == TRAIN, F.col("fold_5")))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the screening split's training rows so that both classes have equal total weight."""
    splits = Splits.of(read_table(spark, data_dir, "campaigns"))
    return operators.add_balanced_weights(splits.keys.where(splits.screening == TRAIN))
