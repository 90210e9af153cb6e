"""Streaming feature scaling, scoring and model training for campaign records."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.execution import cached, prepare_lookup_table
from oddsmith.operators.encoding import Encoder
from oddsmith.operators.logistic import OneClassError, fit_logistic
from oddsmith.operators.saved_models import SavedModels
from oddsmith.operators.tables import get_latest_per_key
from oddsmith.plans.campaigns import (
    FEATURE_SPEC,
    prepare_finished_campaigns,
    derive_attributes,
    encode,
)
from oddsmith.plans.classifier import SuccessClassifier
from oddsmith.sources.stored import KeyedTable, StoredDocument, StoredTable
from oddsmith.streaming.job import StreamingJob

log = logging.getLogger(__name__)


class StreamingScaler(StreamingJob):
    """After each micro-batch, publishes an encoder fitted on all finished campaigns seen so far.

    The state holds one row per numeric column and categorical level, regardless of input volume.
    """

    output_mode = "complete"

    def __init__(self, records_df: DataFrame, output_folder: str):
        super().__init__(
            FEATURE_SPEC.statistics(prepare_finished_campaigns(records_df)),
            output_folder,
        )
        self.published = StoredDocument(self.spark, f"{output_folder}/encoder")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.published.save(FEATURE_SPEC.encoder(batch_df).to_dict())

    def result(self) -> DataFrame:
        return Encoder.from_dict(self.published.load()).describe(self.spark)


class LatestScores(StreamingJob):
    """Maintains every saved model's score for the latest record of each campaign.

    The output table resolves the latest record per key, so the streaming query is stateless.
    """

    _NEWEST_BY = ("exported_at", "row_id")

    def __init__(
        self, records_df: DataFrame, model_terms: DataFrame, output_folder: str
    ):
        self._record = ("campaign_id", "row_id", "exported_at", "state")
        super().__init__(derive_attributes(records_df, *self._record), output_folder)
        self.models = SavedModels(model_terms, FEATURE_SPEC)
        self.scores = KeyedTable(
            self.spark,
            f"{output_folder}/scores",
            ["model_id", "campaign_id"],
            self._NEWEST_BY,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = get_latest_per_key(batch_df, ["campaign_id"], self._NEWEST_BY)
        self.scores.upsert(self.models.score(latest_df, self._record))

    def result(self) -> DataFrame:
        return self.scores.read()


class StreamingModelTrainer(StreamingJob):
    """Refits the default logistic model on all finished campaigns seen so far, using a fixed encoder.

    Each refit warm-starts from the previous model, so it needs only a few passes over the stored training rows.
    """

    def __init__(self, records_df: DataFrame, encoder: Encoder, output_folder: str):
        complete_df = encode(
            prepare_finished_campaigns(records_df, "row_id"), encoder
        ).where("complete")
        super().__init__(
            complete_df.select("row_id", "label", "features"), output_folder
        )
        self.encoder = encoder
        self.training_rows = StoredTable(self.spark, f"{output_folder}/training_rows")
        self.published = StoredDocument(self.spark, f"{output_folder}/model")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.training_rows.append(self._unseen(batch_df).dropDuplicates(["row_id"]))
        previous_model = self.classifier().model if self.published.exists() else None
        try:
            model = fit_logistic(self.training_rows.read(), start=previous_model)
        except OneClassError:
            log.info(
                "No model is published after batch %d: an outcome has not occurred yet.",
                batch_id,
            )
            return
        self.published.save(SuccessClassifier(self.encoder, model).to_dict())

    def classifier(self) -> SuccessClassifier:
        """Load the most recently published classifier."""
        return SuccessClassifier.from_dict(self.published.load())

    def result(self) -> DataFrame:
        model = self.classifier().model
        coefficients_df = model.coefficients(self.spark, self.encoder.names)
        return coefficients_df.withColumn(
            "train_rows", F.lit(model.train_rows).cast("bigint")
        )

    def _unseen(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows with a new ``row_id``. Reads only the IDs of the stored table and does not shuffle it."""
        if not self.training_rows.exists():
            return batch_df
        existing_ids_df = (
            self.training_rows.read()
            .select("row_id")
            .join(prepare_lookup_table(batch_df.select("row_id")), "row_id", "semi")
        )
        return batch_df.join(prepare_lookup_table(existing_ids_df), "row_id", "anti")
