"""Tune, train, save and apply the campaign success classifier."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from oddsmith.execution import create_local_dataframe
from oddsmith.functions import metrics
from oddsmith.operators.encoding import Encoder
from oddsmith.operators.evaluation import (
    CONFUSION_CELLS,
    class_scores,
    confusion_counts,
)
from oddsmith.operators.logistic import LogisticModel, LogisticSpec, fit_logistic
from oddsmith.operators.splits import TEST, TRAIN
from oddsmith.operators.tuning import grid_search, parameter_grid
from oddsmith.plans.campaigns import Study, encode
from oddsmith.sources.stored import StoredDocument, StoredTable

COMPONENTS = 20
# Candidate values of c, from strongest to weakest regularization.
C_VALUES = (0.001, 0.01, 1.0, 10.0)

FINAL_SPEC = LogisticSpec(c=10.0, fit_intercept=False, components=COMPONENTS)
TUNING_GRID = parameter_grid(
    LogisticSpec(components=COMPONENTS),
    c=C_VALUES,
    fit_intercept=(True, False),
    penalty=("l1", "l2"),
)


def tune(study: Study, output_folder: str) -> DataFrame:
    """Rank the grid search candidates, reusing fold accuracies stored in ``output_folder`` for the same dataset."""
    fold_results = StoredTable(
        study.cleaned.sparkSession, f"{output_folder}/grid_folds/{study.digest}"
    )
    return grid_search(study.tuning_rows, TUNING_GRID, fold_results)


@dataclass(frozen=True)
class SuccessClassifier:
    """Fitted pipeline that predicts campaign success: categorical encoding, scaling, PCA and logistic regression."""

    encoder: Encoder
    model: LogisticModel

    @classmethod
    def train(
        cls, study: Study, spec: LogisticSpec = FINAL_SPEC
    ) -> "SuccessClassifier":
        """Fit the principal components and coefficients on the main split's training set."""
        return cls(study.encoder, fit_logistic(study.training_rows, spec))

    def predict(self, attributes_df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` columns. Both are null if a feature is missing."""
        return self.model.predict(encode(attributes_df, self.encoder))

    def counts_by_split(self, study: Study) -> DataFrame:
        """Return confusion counts and ``accuracy`` for the main train and test sets, even if one is empty."""
        splits = create_local_dataframe(
            study.cleaned.sparkSession, [(TRAIN,), (TEST,)], "split string"
        )
        counts = confusion_counts(self.model.predict(study.split_rows), ["split"])
        return (
            splits.join(counts, "split", "left")
            .fillna(0, list(CONFUSION_CELLS))
            .withColumn("accuracy", metrics.accuracy())
        )

    def report(self, study: Study) -> DataFrame:
        """Return support, precision, recall and F1 per ``split`` and ``label``, with each split's accuracy."""
        return class_scores(self.counts_by_split(study)).select(
            "split", "label", "support", "precision", "recall", "f1", "accuracy"
        )

    def to_dict(self) -> dict:
        return {"encoder": self.encoder.to_dict(), "model": self.model.to_dict()}

    @classmethod
    def from_dict(cls, state: dict) -> "SuccessClassifier":
        return cls(
            Encoder.from_dict(state["encoder"]), LogisticModel.from_dict(state["model"])
        )

    def save(self, spark: SparkSession, path: str) -> None:
        StoredDocument(spark, path).save(self.to_dict())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SuccessClassifier":
        return cls.from_dict(StoredDocument(spark, path).load())
