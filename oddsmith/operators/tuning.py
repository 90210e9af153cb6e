"""Model selection for logistic regression: cross-validation, grid search and component count sweeps."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import astuple, fields, replace
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from oddsmith.execution import cached, create_local_dataframe
from oddsmith.functions import metrics
from oddsmith.operators.joins import join_null_safe
from oddsmith.operators.leaderboards import rank
from oddsmith.operators.logistic import (
    TRAINING_COLUMNS,
    LogisticSpec,
    count_outcomes,
    fit_logistic_models,
    fit_out_of_fold,
)
from oddsmith.operators.splits import TEST, TRAIN
from oddsmith.sources.stored import StoredTable

log = logging.getLogger(__name__)

SPEC_COLUMNS = [field.name for field in fields(LogisticSpec)]
_SPEC_SCHEMA = (
    "c double, penalty string, fit_intercept boolean, balanced boolean, components int"
)
_CONFUSION_SCHEMA = "tn bigint, fp bigint, fn bigint, tp bigint"


def parameter_grid(
    base_spec: LogisticSpec, **param_values: Iterable
) -> list[LogisticSpec]:
    """Return a copy of ``base_spec`` for every parameter combination. The first parameter varies slowest."""
    return [
        replace(base_spec, **dict(zip(param_values, values)))
        for values in product(*param_values.values())
    ]


def cross_validate(df: DataFrame, specs: Sequence[LogisticSpec]) -> DataFrame:
    """Return the confusion counts for each spec and ``fold``, using the model trained on the other folds."""
    with cached(df.select(*TRAINING_COLUMNS)) as folds_df:
        models = fit_out_of_fold(folds_df, specs)
        confusion_counts = count_outcomes(
            folds_df, [(model, fold) for (_, fold), model in models.items()]
        )
    results = [
        (*astuple(spec), fold, *counts)
        for (spec, fold), counts in zip(models, confusion_counts)
    ]
    return create_local_dataframe(
        df.sparkSession, results, f"{_SPEC_SCHEMA}, fold int, {_CONFUSION_SCHEMA}"
    )


def grid_search(
    df: DataFrame,
    candidates: Sequence[LogisticSpec],
    fold_results: StoredTable,
    batch_size: int = 8,
) -> DataFrame:
    """Rank candidates by ``mean_accuracy`` over the held-out folds, breaking ties by candidate order.

    Candidates are fitted in batches of ``batch_size``, and each batch's fold accuracies are appended to
    ``fold_results``. Candidates already in that table are skipped, so its results must come from the same data.
    """
    candidates = list(dict.fromkeys(candidates))
    specs_df = _build_spec_table(df.sparkSession, candidates)
    pending = candidates
    if fold_results.exists():
        unscored_df = join_null_safe(
            specs_df, fold_results.read(), SPEC_COLUMNS, "left_anti"
        )
        pending = [spec_from_row(row) for row in sorted(unscored_df.collect())]
    log.info(
        "%d of %d candidates are still to be cross-validated.",
        len(pending),
        len(candidates),
    )

    with cached(df.select(*TRAINING_COLUMNS)) as folds_df:
        for start in range(0, len(pending), batch_size):
            counts_df = cross_validate(folds_df, pending[start : start + batch_size])
            fold_results.append(
                counts_df.withColumn("accuracy", metrics.accuracy()).coalesce(1)
            )

    accuracy_df = (
        fold_results.read()
        .groupBy(*SPEC_COLUMNS)
        .agg(F.avg("accuracy").alias("mean_accuracy"))
    )
    ranked_df = join_null_safe(accuracy_df, specs_df, SPEC_COLUMNS).withColumn(
        "rank", rank("mean_accuracy", ["model_no"])
    )
    return ranked_df.drop("model_no")


def get_best_candidate(ranked_df: DataFrame) -> tuple[LogisticSpec, float]:
    """Return the top-ranked spec from a grid search and its mean accuracy."""
    best_row = ranked_df.where("rank = 1").first()
    return spec_from_row(best_row), best_row.mean_accuracy


def component_sweep(
    df: DataFrame, component_counts: Sequence[int], spec: LogisticSpec = LogisticSpec()
) -> DataFrame:
    """Return ``test_rows`` and ``test_accuracy`` for each component count. Requires a ``split`` column."""
    models = fit_logistic_models(
        df.where(F.col("split") == TRAIN),
        parameter_grid(spec, components=component_counts),
    )
    test_df = df.where(F.col("split") == TEST).withColumn("fold", F.lit(0))
    confusion_counts = count_outcomes(test_df, [(model, 0) for model in models])
    results = [
        (n_components, *counts)
        for n_components, counts in zip(component_counts, confusion_counts)
    ]
    return create_local_dataframe(
        df.sparkSession, results, f"n_components int, {_CONFUSION_SCHEMA}"
    ).select(
        "n_components",
        metrics.total().alias("test_rows"),
        metrics.accuracy().alias("test_accuracy"),
    )


def spec_from_row(row: Row) -> LogisticSpec:
    return LogisticSpec(*(row[name] for name in SPEC_COLUMNS))


def _build_spec_table(spark: SparkSession, specs: Sequence[LogisticSpec]) -> DataFrame:
    spec_rows = [(index, *astuple(spec)) for index, spec in enumerate(specs)]
    return create_local_dataframe(spark, spec_rows, f"model_no int, {_SPEC_SCHEMA}")
