"""Data cleaning and feature engineering for campaign records."""

from pyspark.sql import DataFrame, SparkSession

from oddsmith.execution import materialize
from oddsmith.functions.dates import epoch_to_timestamp
from oddsmith.operators import encoding, tables
from oddsmith.operators.encoding import Encoder, FeatureSpec
from oddsmith.plans import campaigns
from oddsmith.queries.inputs import (
    fit_campaign_encoder,
    load_campaign_study,
    load_new_campaigns,
)
from oddsmith.sources.filesystem import create_scratch_folder
from oddsmith.sources.stored import StoredDocument
from oddsmith.sources.tables import CAMPAIGN_COLUMNS, read_table


def clean_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished campaigns with their label and the attributes known at launch."""
    return campaigns.prepare_finished_campaigns(
        read_table(spark, data_dir, "campaigns"), "row_id"
    )


def campaign_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return UTC creation, launch and deadline timestamps, the launch month and durations in whole days."""
    return read_table(spark, data_dir, "campaigns").select(
        "row_id",
        epoch_to_timestamp("created_at").alias("created_time"),
        epoch_to_timestamp("launched_at").alias("launched_time"),
        epoch_to_timestamp("deadline").alias("deadline_time"),
        *campaigns.calendar_attributes(),
    )


def text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the characters and words in each record's name and blurb."""
    campaigns_df = read_table(spark, data_dir, "campaigns")
    return campaigns_df.select(
        "row_id", *campaigns.char_length_columns(), *campaigns.word_count_columns()
    )


def parent_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's parent category, or null if the JSON is malformed or has no category."""
    return read_table(spark, data_dir, "campaigns").select(
        "row_id", campaigns.category()
    )


def pledge_per_backer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's mean pledge rounded to the cent, or null if it has no backers."""
    return read_table(spark, data_dir, "campaigns").select(
        "row_id", campaigns.pledge_per_backer()
    )


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per attribute in finished campaigns, before imputation."""
    finished_df = campaigns.filter_finished(read_table(spark, data_dir, "campaigns"))
    return tables.count_missing_values(
        finished_df.select(*campaigns.launch_attributes(), *campaigns.LEAKAGE_COLUMNS)
    )


def append_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union ``campaigns`` and ``new_campaigns`` by column name, keeping duplicates."""
    sources = {
        name: read_table(spark, data_dir, name, declared=False)
        for name in ("campaigns", "new_campaigns")
    }
    return tables.union_by_name(sources, ["row_id", *CAMPAIGN_COLUMNS])


def one_hot_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode category and country, dropping the first levels, and include the active indicator names."""
    cleaned_df = materialize(
        clean_campaigns(spark, data_dir).select("row_id", "category", "country")
    )
    encoder = FeatureSpec(drop_first=("category", "country")).fit(cleaned_df)
    active_indicators = [
        encoder.active_indicator(column).alias(f"{column}_column")
        for column in encoder.levels
    ]
    return cleaned_df.select(
        "row_id", encoder.raw().alias("indicators"), *active_indicators
    )


def one_hot_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode ``staff_pick``, keeping both levels so that nulls remain distinguishable."""
    staff_picks_df = clean_campaigns(spark, data_dir).select("row_id", "staff_pick")
    return encoding.one_hot_encode(staff_picks_df, ["staff_pick"], drop_first=False)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the six numeric columns to z-scores so that outliers are comparable across columns."""
    columns = campaigns.FEATURE_SPEC.numeric
    return encoding.standardize(
        materialize(clean_campaigns(spark, data_dir).select("row_id", *columns)),
        columns,
    )


def features_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study's unscaled features and label, for models that do not need scaling."""
    cleaned_df = materialize(
        tables.drop_by_prefix(clean_campaigns(spark, data_dir), "country")
    )
    encoded_df = campaigns.FEATURE_SPEC.fit(cleaned_df).as_columns(
        cleaned_df, standardize=False
    )
    return tables.assemble_features_and_label(encoded_df, "label", ["row_id"])[0]


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finished campaign's label and standardized features, flagging rows with no null features."""
    return load_campaign_study(spark, data_dir).encoded.select(
        "row_id", "label", "features", "complete"
    )


def unpivot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per finished campaign and feature, with the label and raw and standardized values."""
    study = load_campaign_study(spark, data_dir)
    long_df = study.encoder.as_long(study.cleaned, ["row_id", "label"])
    return long_df.select("row_id", "feature", "label", "raw_value", "value")


def fit_feature_scaler(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the encoder for use on new data, and return each feature's mean and standard deviation."""
    return _fit_and_reload_encoder(spark, data_dir, output).describe(spark)


def transform_new_campaigns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Transform new campaigns with the study's saved encoder and flag unseen categories."""
    encoder = _fit_and_reload_encoder(spark, data_dir, output)
    return load_new_campaigns(spark, data_dir).select(
        "row_id",
        "label",
        encoder.standardized().alias("features"),
        encoder.unseen("category").alias("unseen_category"),
    )


def _fit_and_reload_encoder(
    spark: SparkSession, data_dir: str, output: str | None
) -> Encoder:
    """Fit and save the study's encoder, then reload it as another session would."""
    document = StoredDocument(spark, output or create_scratch_folder(spark, "encoder"))
    document.save(fit_campaign_encoder(spark, data_dir).to_dict())
    return Encoder.from_dict(document.load())
