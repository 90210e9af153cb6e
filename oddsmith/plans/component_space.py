"""Persisted PCA model that can project new campaigns or be updated incrementally with them."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from oddsmith.operators.encoding import Encoder
from oddsmith.operators.moments import Moments, moments
from oddsmith.operators.pca import Pca
from oddsmith.plans.campaigns import Study, encode
from oddsmith.sources.stored import StoredDocument

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ComponentSpace:
    """Incremental PCA state: a fixed encoder, cumulative moments, the fitted PCA and the IDs of applied updates."""

    encoder: Encoder
    moments: Moments
    pca: Pca
    updates: tuple[str, ...] = ()

    @classmethod
    def fit(cls, study: Study) -> "ComponentSpace":
        initial_moments = moments(study.model_rows)
        if initial_moments is None:
            raise ValueError("There is no finished campaign with complete features.")
        return cls(study.encoder, initial_moments, Pca.from_moments(initial_moments))

    def project(self, attributes_df: DataFrame, n_components: int) -> DataFrame:
        """Project campaigns with no null features onto the top ``n_components`` components, adding ``scores``."""
        return self.pca.leading(n_components).project(
            encode(attributes_df, self.encoder).where("complete")
        )

    def updated(self, attributes_df: DataFrame, update_id: str) -> "ComponentSpace":
        """Return the model updated with finished campaigns that have no null features, without rereading old rows.

        Idempotent: an ``update_id`` that was already applied is a no-op, so retries are safe.
        """
        if update_id in self.updates:
            log.info("The update %s was applied before.", update_id)
            return self
        batch_moments = moments(
            encode(attributes_df, self.encoder).where("complete AND label IS NOT NULL")
        )
        merged_moments = self.moments + batch_moments if batch_moments else self.moments
        return ComponentSpace(
            self.encoder,
            merged_moments,
            Pca.from_moments(merged_moments),
            (*self.updates, update_id),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        artifacts = {"encoder": self.encoder, "moments": self.moments, "pca": self.pca}
        state = {name: artifact.to_dict() for name, artifact in artifacts.items()}
        StoredDocument(spark, path).save(state | {"updates": self.updates})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ComponentSpace":
        state = StoredDocument(spark, path).load()
        return cls(
            Encoder.from_dict(state["encoder"]),
            Moments.from_dict(state["moments"]),
            Pca.from_dict(state["pca"]),
            tuple(state["updates"]),
        )


def update_saved_space(
    spark: SparkSession, path: str, attributes_df: DataFrame, update_id: str
) -> ComponentSpace:
    """Update the model at ``path`` with new campaigns and save it, unless the update was already applied."""
    current_space = ComponentSpace.load(spark, path)
    updated_space = current_space.updated(attributes_df, update_id)
    if updated_space is not current_space:
        updated_space.save(spark, path)
    return updated_space
