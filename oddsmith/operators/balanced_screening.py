"""Class-balanced univariate logistic regression on the ``points`` format described in ``screening``.

Each model is warm-started within a task on a histogram of its feature, whose size is independent of the row
count. Newton steps over all points then refine it to the exact solution; the warm start makes one or two enough.
"""

import logging
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.execution import collect_at_most, create_local_dataframe
from oddsmith.functions.columns import sql_identifier
from oddsmith.operators.joins import join_null_safe
from oddsmith.operators.newton import (
    Derivatives,
    NewtonSolver,
    logistic_derivatives,
    minimize,
)
from oddsmith.operators.screening import fit_centered_rules

log = logging.getLogger(__name__)

MAX_MODELS = 200_000
# Width on the asinh scale: absolute near 0 and relative further out, so 1,000 bins span six orders of magnitude.
_BIN_WIDTH = 1 / 64


def fit_balanced_models(
    points: DataFrame,
    keys: Sequence[str],
    held_out: Sequence | None = None,
    c: float = 10.0,
) -> DataFrame:
    """Fit one model per key and fold on the other folds, reporting the training row count as ``train_rows``.

    ``slope`` and ``intercept`` minimize ``c`` times the weighted log loss plus half the squared slope. Both
    are 0 if the classes have equal means or one is missing. ``points`` is scanned multiple times.
    """
    centered_rules = fit_centered_rules(points, keys, held_out)
    warm_starts = join_null_safe(
        centered_rules, _fit_on_histograms(points, keys, c), [*keys, "fold"]
    )
    models = collect_at_most(
        warm_starts, MAX_MODELS, "one-feature models to fit at once"
    )
    solvers = {
        model_no: _init_solver(model.start, c)
        for model_no, model in enumerate(models)
        if model.direction
    }
    id_columns = [*keys, "fold", "train_rows"]
    schema = f"model_no int, {_schema_ddl(centered_rules, id_columns)}, slope double, intercept double"

    def to_dataframe(coefficients: Mapping[int, Sequence[float]]) -> DataFrame:
        rows = [
            (i, *(models[i][name] for name in id_columns), *coefs)
            for i, coefs in coefficients.items()
        ]
        return create_local_dataframe(points.sparkSession, rows, schema)

    minimize(
        solvers,
        lambda trial_coefs: _sum_derivatives(points, to_dataframe(trial_coefs), keys),
    )
    if num_unconverged := sum(not solver.converged for solver in solvers.values()):
        log.warning(
            "%d of %d one-feature models did not converge.",
            num_unconverged,
            len(models),
        )
    fitted_coefs = {model_no: solver.best for model_no, solver in solvers.items()}
    return to_dataframe(
        dict.fromkeys(range(len(models)), (0.0, 0.0)) | fitted_coefs
    ).drop("model_no")


def fit_balanced_rules(
    points: DataFrame, keys: Sequence[str], held_out: Sequence | None = None
) -> DataFrame:
    """Run ``fit_balanced_models`` and return threshold rules that predict 1 where the model score is positive."""
    return fit_balanced_models(points, keys, held_out).select(
        *keys,
        "fold",
        F.signum("slope").alias("direction"),
        F.expr("coalesce(try_divide(-intercept, slope), 0D) AS threshold"),
        F.lit(0.0).alias("margin"),
    )


def _init_solver(initial_coefs: Sequence[float], c: float) -> NewtonSolver:
    return NewtonSolver(
        np.array(initial_coefs), l1=np.zeros(2), l2=np.array([1 / c, 0.0])
    )


def _schema_ddl(df: DataFrame, columns: Sequence[str]) -> str:
    dtypes = dict(df.dtypes)
    return ", ".join(f"{sql_identifier(name)} {dtypes[name]}" for name in columns)


def _fit_on_histograms(points: DataFrame, keys: Sequence[str], c: float) -> DataFrame:
    """Fit ``start`` (initial slope and intercept) per key and fold, approximating values by per-class bin means."""

    def fit(design: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
        solver = _init_solver((0.0, 0.0), c)
        class_sizes = np.bincount(labels, counts, minlength=2)
        if class_sizes.all():
            weights = counts * class_sizes.mean() / class_sizes[labels]
            minimize(
                {0: solver},
                lambda coefs: {
                    0: logistic_derivatives(design, labels, weights, coefs[0])
                },
            )
        return solver.best

    def fit_folds(key: tuple, bins: pa.Table) -> pa.Table:
        design = np.column_stack([bins["mean"], np.ones(bins.num_rows)])
        labels = bins["label"].to_numpy()
        counts = bins["n"].to_numpy()
        folds = bins["fold"].combine_chunks().dictionary_encode()
        train_masks = (
            folds.indices.to_numpy() != fold for fold in range(len(folds.dictionary))
        )
        warm_starts = [
            fit(design[mask], labels[mask], counts[mask]) for mask in train_masks
        ]
        key_columns = {
            name: pa.repeat(value, len(warm_starts)) for name, value in zip(keys, key)
        }
        return pa.table(key_columns | {"fold": folds.dictionary, "start": warm_starts})

    return (
        points.selectExpr("*", "stack(2, 0, negatives, 1, positives) AS (label, n)")
        .where("n > 0")
        .groupBy(
            *keys, "fold", "label", F.rint(F.asinh("value") / _BIN_WIDTH).alias("bin")
        )
        .agg(F.expr("sum(n) AS n"), F.expr("sum(n * value) / sum(n) AS mean"))
        .groupBy(*keys)
        .applyInArrow(
            fit_folds, f"{_schema_ddl(points, [*keys, 'fold'])}, start array<double>"
        )
    )


def _sum_derivatives(
    points: DataFrame, models: DataFrame, keys: Sequence[str]
) -> dict[int, Derivatives]:
    """Aggregate each model's loss, gradient and Hessian over its training points in a single pass."""
    terms = (
        join_null_safe(
            points, F.broadcast(models.withColumnRenamed("fold", "held_out")), keys
        )
        .where("fold != held_out")
        .selectExpr("*", "intercept + slope * value AS score")
        .selectExpr("*", "exp(-abs(score)) AS odds")
        .selectExpr(
            "*",
            "log1p(odds) AS shared_loss",
            "if(score > 0, 1D, odds) / (1 + odds) AS chance",
            "odds / ((1 + odds) * (1 + odds)) AS curvature",
        )
    )

    def balanced_sum(negative_expr: str, positive_expr: str):
        negative_mean = f"sum(negatives * ({negative_expr})) / sum(negatives)"
        positive_mean = f"sum(positives * ({positive_expr})) / sum(positives)"
        return F.expr(
            f"({negative_mean} + {positive_mean}) * sum(negatives + positives) / 2"
        )

    sums = terms.groupBy("model_no").agg(
        balanced_sum(
            "shared_loss + greatest(score, 0D)", "shared_loss + greatest(-score, 0D)"
        ),
        balanced_sum("chance * value", "(chance - 1) * value"),
        balanced_sum("chance", "chance - 1"),
        *(
            balanced_sum(term, term)
            for term in ("curvature * value * value", "curvature * value", "curvature")
        ),
    )
    return {
        model_no: Derivatives(
            loss,
            np.array([grad_slope, grad_intercept]),
            np.array([[h00, h01], [h01, h11]]),
        )
        for model_no, loss, grad_slope, grad_intercept, h00, h01, h11 in sums.collect()
    }
