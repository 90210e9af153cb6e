"""Binary classification evaluation. Reports are derived from confusion counts that are aggregated once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions import metrics
from oddsmith.functions.numbers import ratio_or_zero

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep rows where ``label`` and ``prediction`` are both 0 or 1."""
    return predictions.where("label IN (0, 1) AND prediction IN (0, 1)")


def confusion_count_columns() -> list[Column]:
    """Return the ``tn``, ``fp``, ``fn`` and ``tp`` aggregate expressions over ``label`` and ``prediction``."""
    return [
        F.expr(f"count_if(label = {label} AND prediction = {prediction}) AS {cell}")
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]


def confusion_counts(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts for each group with valid predictions. Supports streaming DataFrames."""
    counts = (
        filter_valid_predictions(predictions)
        .groupBy(*keys)
        .agg(*confusion_count_columns())
    )
    return counts if keys else counts.where(metrics.total() > 0)


def counts_by_attribute(
    predictions: DataFrame, attributes: DataFrame, join_key: str, keys: Sequence[str]
) -> DataFrame:
    """Compute confusion counts grouped by the columns of ``attributes``, which has one row per ``join_key``.

    Unmatched predictions are kept with ``matched`` set to false. Predictions are aggregated before the join,
    so a hot key contributes only one row per group to it.
    """
    attribute_columns = [name for name in attributes.columns if name != join_key]
    return (
        confusion_counts(predictions, [join_key, *keys])
        .join(attributes.withColumn("matched", F.lit(True)), join_key, "left")
        .fillna({"matched": False})
        .groupBy(*keys, "matched", *attribute_columns)
        .agg(*(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS))
    )


def confusion_rate_columns() -> dict[str, Column]:
    """Return each confusion count normalized by the size of its true class, or 0 if that class is absent."""
    class_sizes = [F.expr("tn + fp"), F.expr("fn + tp")]
    return {
        cell: ratio_or_zero(cell, class_sizes[label])
        for cell, (label, _) in CONFUSION_CELLS.items()
    }


def confusion_matrix(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return four rows per group, including empty cells, with ``label``, ``prediction``, ``n`` and ``share``."""
    rates = confusion_rate_columns()
    cells = [
        F.struct(
            F.lit(label).alias("label"),
            F.lit(prediction).alias("prediction"),
            F.col(cell).alias("n"),
            rates[cell].alias("share"),
        )
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return counts.select(*keys, F.inline(F.array(*cells)))


def class_scores(counts: DataFrame) -> DataFrame:
    """Expand each row into one per class, adding ``label``, ``support``, ``precision``, ``recall`` and ``f1``.

    Undefined scores are reported as 0.
    """
    return counts.select("*", F.inline(_per_class_scores()))


def classification_report(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Report scores per group for each observed or predicted class, plus accuracy and macro and weighted averages."""
    score_names = ("precision", "recall", "f1")
    classes = [F.col("classes")[0], F.col("classes")[1]]
    is_present = [F.expr("tn + fp + fn > 0"), F.expr("fp + fn + tp > 0")]
    num_classes = is_present[0].cast("int") + is_present[1].cast("int")
    n = metrics.total()
    null_score = F.lit(None).cast("double")

    def build_entry(name: str, values: Sequence[Column], support: Column = n) -> Column:
        score_columns = [
            value.alias(score) for score, value in zip(score_names, values)
        ]
        return F.struct(
            F.lit(name).alias("entry"), *score_columns, support.alias("support")
        )

    entries = [
        F.when(
            is_present[label],
            build_entry(
                str(label), [stats[score] for score in score_names], stats["support"]
            ),
        )
        for label, stats in enumerate(classes)
    ]
    entries += [
        build_entry("accuracy", [null_score, null_score, metrics.accuracy()]),
        build_entry(
            "macro avg",
            [
                sum(stats[score] for stats in classes) / num_classes
                for score in score_names
            ],
        ),
        build_entry(
            "weighted avg",
            [
                sum(stats[score] * stats["support"] for stats in classes) / n
                for score in score_names
            ],
        ),
    ]
    return counts.withColumn("classes", _per_class_scores()).select(
        *keys, F.inline(F.array_compact(F.array(*entries)))
    )


def log_losses(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the log loss and ``bic`` of the hard predictions, and the log loss of ``probability``, per group."""
    loss = metrics.row_log_loss("label", "probability")
    return (
        filter_valid_predictions(predictions)
        .groupBy(*keys)
        .agg(
            *confusion_count_columns(),
            F.count(loss).alias("n_soft"),
            F.avg(loss).alias("soft_log_loss"),
        )
        .select(
            *keys,
            metrics.total().alias("n"),
            *metrics.metric_columns("hard_log_loss", "bic"),
            "n_soft",
            "soft_log_loss",
        )
    )


def apply_scorers(
    predictions: DataFrame,
    scorers: Mapping[str, str | Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Evaluate the scorers, returning one row per group and ``scorer`` with its ``value``.

    A scorer is a built-in metric name or a custom expression, which may reference ``tn``, ``fp``, ``fn`` and
    ``tp`` and aggregate any column of ``predictions``. All scorers run in a single aggregation, and unknown
    metric names are rejected before it starts.
    """
    if not scorers:
        raise ValueError("Name at least one scorer.")
    score_structs = [
        F.struct(
            F.lit(name).alias("scorer"),
            (metrics.get_metric(scorer) if isinstance(scorer, str) else scorer)
            .cast("double")
            .alias("value"),
        )
        for name, scorer in scorers.items()
    ]
    scored_df = (
        filter_valid_predictions(predictions)
        .groupBy(*keys)
        .agg(*confusion_count_columns(), F.array(*score_structs).alias("results"))
    )
    return scored_df.select(*keys, F.inline("results"))


def _per_class_scores() -> Column:
    def build_scores(label: int, tp_col: str, fp_col: str, fn_col: str) -> Column:
        return F.struct(
            F.lit(label).alias("label"),
            F.expr(f"{tp_col} + {fn_col}").alias("support"),
            ratio_or_zero(tp_col, F.expr(f"{tp_col} + {fp_col}")).alias("precision"),
            ratio_or_zero(tp_col, F.expr(f"{tp_col} + {fn_col}")).alias("recall"),
            ratio_or_zero(
                F.expr(f"2 * {tp_col}"), F.expr(f"2 * {tp_col} + {fp_col} + {fn_col}")
            ).alias("f1"),
        )

    return F.array(build_scores(0, "tn", "fn", "fp"), build_scores(1, "tp", "fp", "fn"))
