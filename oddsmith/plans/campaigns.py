"""Prepare campaign records for modeling: cleaning, feature engineering, train/test splits and CV folds."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.execution import materialize, spread
from oddsmith.functions.columns import bool_to_int, map_values
from oddsmith.functions.dates import month_of, whole_days_between
from oddsmith.functions.numbers import finite_or_null, rounded_ratio
from oddsmith.functions.text import char_length, parent_category, word_count
from oddsmith.operators.encoding import Encoder, FeatureSpec
from oddsmith.operators.splits import TRAIN, StratifiedFolds, exact_holdout_split
from oddsmith.operators.tables import filter_in
from oddsmith.sources.stages import compute_content_digest

# Maps each finished campaign state to its label.
OUTCOME_LABELS = {"failed": 0, "successful": 1}
# Only known after a campaign ends. These leak the target and must not be used as features.
LEAKAGE_COLUMNS = ("backers_count", "usd_pledged")

FEATURE_SPEC = FeatureSpec(
    numeric=(
        "goal",
        "launched_month",
        "launch_duration",
        "created_duration",
        "name_word_len",
        "blurb_word_len",
    ),
    drop_first=("category",),
    keep_all=("staff_pick",),
)

SEED = 123
MAIN_TEST_SHARE = 0.3
SCREENING_TEST_SHARE = 0.7
SCREENING_FOLDS = 15
TUNING_FOLDS = 5


def label() -> Column:
    """Return 1 for a successful campaign, 0 for a failed one, and null for any other state."""
    return map_values("state", OUTCOME_LABELS).alias("label")


def filter_finished(records: DataFrame) -> DataFrame:
    return filter_in(records, "state", OUTCOME_LABELS)


def calendar_attributes() -> list[Column]:
    """Return columns for the launch month and the days from launch and from creation to the deadline."""
    return [
        month_of("launched_at").alias("launched_month"),
        whole_days_between("launched_at", "deadline").alias("launch_duration"),
        whole_days_between("created_at", "deadline").alias("created_duration"),
    ]


def word_count_columns() -> list[Column]:
    return [
        word_count(col_name).alias(f"{col_name}_word_len")
        for col_name in ("name", "blurb")
    ]


def char_length_columns() -> list[Column]:
    return [
        char_length(col_name).alias(f"{col_name}_char_len")
        for col_name in ("name", "blurb")
    ]


def category() -> Column:
    return parent_category("category").alias("category")


def pledge_per_backer() -> Column:
    return rounded_ratio("usd_pledged", "backers_count").alias("pledge_per_backer")


def launch_attributes() -> list[Column]:
    """Return the attribute columns available at launch time, without imputing missing values."""
    return [
        finite_or_null("goal").alias("goal"),
        *calendar_attributes(),
        *word_count_columns(),
        category(),
        F.col("country"),
        bool_to_int("staff_pick").alias("staff_pick"),
    ]


def derive_attributes(records: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``extra_cols``, the label and attributes for records in any state. A null blurb counts as 0 words."""
    return records.select(*extra_cols, label(), *launch_attributes()).fillna(
        {"blurb_word_len": 0}
    )


def prepare_finished_campaigns(
    records: DataFrame, *extra_cols: str | Column
) -> DataFrame:
    """Apply ``derive_attributes`` to finished campaigns only. Duplicates are not removed."""
    return derive_attributes(filter_finished(records), *extra_cols)


def derive_deduplicated_feed(feed: DataFrame, *extra_cols: str) -> DataFrame:
    """Apply ``derive_attributes`` to a feed and drop redelivered records, leaving one row per ``row_id``.

    Deduplication runs after the text columns are reduced to counts, to shuffle less data.
    """
    return derive_attributes(feed, "row_id", *extra_cols).distinct()


def encode(attributes_df: DataFrame, encoder: Encoder) -> DataFrame:
    """Add the standardized ``features`` and a ``complete`` flag that is true when no feature is null."""
    return attributes_df.withColumns(
        {"features": encoder.standardized(), "complete": encoder.complete()}
    )


class Splits:
    """Holdout splits and cross-validation folds for the model rows (finished campaigns with no null features)."""

    def __init__(self, model_rows: DataFrame):
        self.keys = model_rows.select("row_id", "label")

    @classmethod
    def of(cls, records: DataFrame) -> "Splits":
        """Build splits directly from typed records, without reading the blurb or category columns."""
        not_null = " AND ".join(f"{name} IS NOT NULL" for name in FEATURE_SPEC.numeric)
        return cls(
            materialize(
                prepare_finished_campaigns(records, "row_id")
                .where(not_null)
                .select("row_id", "label")
            )
        )

    @cached_property
    def main(self) -> Column:
        """The 70/30 train/test assignment for models that use all features."""
        return exact_holdout_split(self.keys, "row_id", MAIN_TEST_SHARE, SEED)

    @cached_property
    def screening(self) -> Column:
        """The 30/70 train/test assignment for single-feature models."""
        return exact_holdout_split(self.keys, "row_id", SCREENING_TEST_SHARE, SEED)

    @cached_property
    def screening_folds(self) -> StratifiedFolds:
        """15 stratified folds over all rows."""
        return StratifiedFolds(self.keys, "row_id", SCREENING_FOLDS)

    @cached_property
    def tuning_folds(self) -> StratifiedFolds:
        """5 stratified folds over the main split's training set."""
        return StratifiedFolds(
            self.keys.where(self.main == TRAIN), "row_id", TUNING_FOLDS
        )


class Study:
    """Cleaned campaigns, their fitted encoder, and the splits shared by all analyses.

    Scaling is fitted on all rows before splitting, so test rows contribute to the means and standard
    deviations. Their labels are not used.
    """

    def __init__(self, cleaned_df: DataFrame, encoder: Encoder):
        self.cleaned = cleaned_df
        self.encoder = encoder
        self.encoded = encode(cleaned_df, encoder)
        self.model_rows = self.encoded.where("complete")
        self.splits = Splits(self.model_rows)

    @classmethod
    def of(cls, records: DataFrame) -> "Study":
        """Build a study from typed records with a unique ``row_id``. Text columns are read only once."""
        cleaned_df = materialize(prepare_finished_campaigns(spread(records), "row_id"))
        return cls(cleaned_df, FEATURE_SPEC.fit(cleaned_df))

    @cached_property
    def digest(self) -> str:
        """Content hash of the cleaned campaigns, used to detect stale stored results."""
        return compute_content_digest(self.cleaned)

    @cached_property
    def split_rows(self) -> DataFrame:
        """The model rows with their main train/test assignment in the ``split`` column."""
        return self.model_rows.withColumn("split", self.splits.main)

    @cached_property
    def training_rows(self) -> DataFrame:
        return self.split_rows.where(F.col("split") == TRAIN)

    @cached_property
    def screening_rows(self) -> DataFrame:
        """The model rows, each assigned to one of 15 stratified folds."""
        return self.splits.screening_folds.assign(self.model_rows)

    @cached_property
    def tuning_rows(self) -> DataFrame:
        """The training rows, each assigned to one of 5 stratified folds."""
        return self.splits.tuning_folds.assign(self.training_rows)
