"""Univariate feature screening: measure how well each feature predicts the label on its own.

Screening needs one small model per feature and fold, hundreds in total. They are fitted together as groups of
one long-format table, so the number of Spark jobs does not depend on the number of features or folds.

That table, ``points``, has key columns identifying a feature (and any outer group), a ``fold``, a ``value``,
and the counts of ``negatives`` and ``positives`` with that value. A hold-out split is the special case of two
folds where only one is scored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from oddsmith.execution import (
    collect_at_most,
    prepare_lookup_table,
    materialize,
    spread,
)
from oddsmith.functions import metrics
from oddsmith.functions.columns import sql_identifier
from oddsmith.functions.numbers import is_finite
from oddsmith.operators.evaluation import CONFUSION_CELLS, confusion_rate_columns
from oddsmith.operators.joins import join_null_safe
from oddsmith.operators.splits import assign_stratified_folds

MAX_TARGETS = 10_000
# Relative tolerance for comparing means of non-integer values. Integer sums are exact and need none.
_SUMMATION_TOLERANCE = 1e-13


def explode_to_points(
    df: DataFrame, values_col: str | Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode each row's vector into points keyed by ``group_cols`` and the 0-based ``position``.

    Null, NaN and infinite values are dropped without affecting the row's other features.
    """
    exploded_df = df.select(
        *group_cols,
        "fold",
        "label",
        F.posexplode(values_col).alias("position", "value"),
    )
    return exploded_df.where(is_finite("value")).select(
        *group_cols,
        "position",
        "fold",
        F.col("value").cast("double"),
        (1 - F.col("label")).alias("negatives"),
        F.col("label").alias("positives"),
    )


def aggregate_duplicate_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the class counts per key, fold and distinct value. An indicator reduces to two rows per fold."""
    count_exprs = (
        F.sum(col_name).alias(col_name) for col_name in ("negatives", "positives")
    )
    return points.groupBy(*keys, "fold", "value").agg(*count_exprs)


def fit_centered_rules(
    points: DataFrame, keys: Sequence[str], held_out: Sequence | None = None
) -> DataFrame:
    """Fit a centred classifier for each key and fold, training on the other folds.

    The classifier is a single principal component followed by logistic regression without an intercept. The
    component only centres the value, and the slope has the sign of the covariance with the label, so no
    iteration is needed: it predicts 1 on the positive class's side of the mean. ``direction`` indicates that
    side, or is 0 if the class means are equal. ``held_out`` lists the folds to return rules for; by default
    each fold is held out in turn.
    """
    train_stats_df = _training_sums(points, keys)
    if held_out is not None:
        train_stats_df = train_stats_df.where(F.col("fold").isin(*held_out))
    margin = f"if(fractions > 0, {_SUMMATION_TOLERANCE}D * size / (n0 + n1), 0D)"
    mean_diff = "try_divide(sum1, n1) - try_divide(sum0, n0)"
    return train_stats_df.selectExpr(
        *map(sql_identifier, keys),
        "fold",
        "n0 + n1 AS train_rows",
        f"if(lowest < highest AND abs({mean_diff}) > {margin}, signum({mean_diff}), 0D) AS direction",
        "coalesce(try_divide(sum0 + sum1, n0 + n1), 0D) AS threshold",
        f"{margin} AS margin",
    )


def held_out_confusion_counts(
    points: DataFrame, rules_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the confusion counts of each rule on its held-out fold.

    A rule predicts 1 for values that lie more than ``margin`` beyond ``threshold`` in its ``direction``.
    """
    predictions_df = join_null_safe(
        points, prepare_lookup_table(rules_df), [*keys, "fold"]
    ).withColumn("prediction", F.expr("int(direction * (value - threshold) > margin)"))
    count_exprs = [
        F.expr(
            f"sum(if(prediction = {prediction}, {'positives' if label else 'negatives'}, 0)) AS {cell}"
        )
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return predictions_df.groupBy(*keys, "fold").agg(*count_exprs)


def centered_balanced_accuracy(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cross-validate the centred classifier for each key.

    Returns the row count ``n``, the number of ``positives``, the ``mean`` balanced accuracy over non-empty
    folds, and twice its standard deviation as ``spread``.
    """
    counts_df = held_out_confusion_counts(
        points, fit_centered_rules(points, keys), keys
    )
    return counts_df.groupBy(*keys).agg(
        F.sum(metrics.total()).alias("n"),
        F.expr("sum(fn + tp) AS positives"),
        F.avg(metrics.balanced_accuracy()).alias("mean"),
        (2 * F.stddev_pop(metrics.balanced_accuracy())).alias("spread"),
    )


def holdout_report(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's test set confusion counts with ``test_rows``, ``accuracy`` and each ``<cell>_share``."""
    rate_exprs = [
        rate.alias(f"{cell}_share") for cell, rate in confusion_rate_columns().items()
    ]
    summary_exprs = metrics.total().alias("test_rows"), metrics.accuracy().alias(
        "accuracy"
    )
    return counts_df.select(*keys, *CONFUSION_CELLS, *summary_exprs, *rate_exprs)


def screen_one_vs_rest(df: DataFrame, key: str, n_folds: int) -> DataFrame:
    """Compute ``centered_balanced_accuracy`` per ``position`` and ``target`` class of a multiclass ``label``.

    Each target has its own folds, stratified by its binary label in ``key`` order. Rows with a null label
    are dropped.
    """
    labelled_df = materialize(
        spread(df.where(F.col("label").isNotNull()).select(key, "label", "features"))
    )
    classes = collect_at_most(
        labelled_df.select("label").distinct(), MAX_TARGETS, "classes to screen against"
    )
    targets = F.lit([row.label for row in classes]).cast(
        ArrayType(df.schema["label"].dataType)
    )
    exploded_df = labelled_df.withColumn("target", F.explode(targets))
    folds_df = assign_stratified_folds(
        exploded_df.withColumn("label", F.expr("int(label = target)")),
        key,
        n_folds,
        ["target"],
    )
    return centered_balanced_accuracy(
        explode_to_points(folds_df, "features", ["target"]), ["target", "position"]
    )


def _training_sums(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key and fold, compute the counts, sums, minimum and maximum over all other folds."""
    sum_exprs = {
        "n0": "negatives",
        "n1": "positives",
        "sum0": "negatives * value",
        "sum1": "positives * value",
        "size": "(negatives + positives) * abs(value)",
        "fractions": "int(value != rint(value))",
    }
    fold_stats_df = points.groupBy(*keys, "fold").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    # Sum the preceding and following folds; subtracting one fold from the total risks catastrophic cancellation.
    window_spec = f"PARTITION BY {', '.join(map(sql_identifier, keys))} ORDER BY fold"
    preceding = f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    following = f"OVER ({window_spec} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
    return fold_stats_df.selectExpr(
        *map(sql_identifier, keys),
        "fold",
        *(
            f"zeroifnull(sum({name}) {preceding}) + zeroifnull(sum({name}) {following}) AS {name}"
            for name in sum_exprs
        ),
        f"least(min(lowest) {preceding}, min(lowest) {following}) AS lowest",
        f"greatest(max(highest) {preceding}, max(highest) {following}) AS highest",
    )
