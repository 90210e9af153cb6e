"""Input loaders shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.execution import spread
from oddsmith.functions.vectors import is_vector
from oddsmith.operators.encoding import Encoder
from oddsmith.plans.campaigns import (
    FEATURE_SPEC,
    Study,
    prepare_finished_campaigns,
    derive_deduplicated_feed,
)
from oddsmith.sources.tables import read_table

VECTOR_WIDTH = 64


def load_campaign_study(spark: SparkSession, data_dir: str) -> Study:
    return Study.of(read_table(spark, data_dir, "campaigns"))


def fit_campaign_encoder(spark: SparkSession, data_dir: str) -> Encoder:
    """Fit only the study's encoder, which does not require materializing the cleaned rows."""
    return FEATURE_SPEC.fit(
        prepare_finished_campaigns(spread(read_table(spark, data_dir, "campaigns")))
    )


def load_new_campaigns(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load the attributes of new campaign records in any state, deduplicated by ``row_id``."""
    return derive_deduplicated_feed(
        spread(read_table(spark, data_dir, "new_campaigns")), *extra_columns
    )


def load_valid_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``vec_id``, ``label`` and ``features`` for embeddings that consist of 64 finite values."""
    valid_df = read_table(spark, data_dir, "embeddings").where(
        is_vector("embedding", VECTOR_WIDTH)
    )
    return valid_df.select("vec_id", "label", F.col("embedding").alias("features"))
