"""Classification metrics as expressions over the confusion matrix counts ``tn``, ``fp``, ``fn`` and ``tp``.

Class 1 is the positive class. All metrics use the same four counts, so a single aggregation is enough for any
number of them. A ratio with a zero denominator is null unless stated otherwise.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddsmith.functions.columns import column

# Probabilities are clipped to [EPSILON, 1 - EPSILON] to keep the log loss finite.
EPSILON = 2.0**-52


def total() -> Column:
    return F.expr("tn + fp + fn + tp")


def accuracy() -> Column:
    return F.try_divide(F.expr("tn + tp"), total())


def sensitivity() -> Column:
    """Return the true positive rate (recall)."""
    return F.expr("try_divide(tp, tp + fn)")


def specificity() -> Column:
    """Return the true negative rate."""
    return F.expr("try_divide(tn, tn + fp)")


def ppv() -> Column:
    """Return the positive predictive value (precision)."""
    return F.expr("try_divide(tp, tp + fp)")


def npv() -> Column:
    """Return the negative predictive value."""
    return F.expr("try_divide(tn, tn + fn)")


def balanced_accuracy() -> Column:
    """Return the mean recall over the classes present in the labels."""
    return F.coalesce((sensitivity() + specificity()) / 2, sensitivity(), specificity())


def f1() -> Column:
    """Return the F1 score of the positive class, or 0 if that class is neither present nor predicted."""
    return F.expr("coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D)")


def hard_log_loss() -> Column:
    """Return the mean log loss with 0/1 predictions treated as probabilities, which is a rescaled error rate."""
    total_loss = F.expr("fp + fn") * -math.log(EPSILON) + F.expr(
        "tn + tp"
    ) * -math.log1p(-EPSILON)
    return F.try_divide(total_loss, total())


def bic(parameters: int = 2) -> Column:
    """Return ``2 * hard_log_loss + parameters * ln(n)``; lower is better.

    This uses the mean loss of hard predictions, whereas the standard Bayesian information criterion sums the loss
    of predicted probabilities. Scores are therefore only comparable between models evaluated on equal row counts.
    """
    return 2 * hard_log_loss() + parameters * F.log(total())


def row_log_loss(label: str | Column, probability: str | Column) -> Column:
    """Return the per-row cross-entropy, or null if the positive-class ``probability`` is not in [0, 1]."""
    probability = column(probability)
    true_class_probability = F.when(column(label) == 1, probability).otherwise(
        1 - probability
    )
    clipped = F.least(
        F.greatest(true_class_probability, F.lit(EPSILON)), F.lit(1 - EPSILON)
    )
    return F.when(probability.between(0, 1), -F.log(clipped))


BUILTIN_METRICS: dict[str, Callable[[], Column]] = {
    "accuracy": accuracy,
    "balanced_accuracy": balanced_accuracy,
    "bic": bic,
    "f1": f1,
    "hard_log_loss": hard_log_loss,
    "npv": npv,
    "ppv": ppv,
    "sensitivity": sensitivity,
    "specificity": specificity,
}
# Metrics used to screen and rank features, and the subset for which lower values are better.
SCREENING_METRICS = (
    "bic",
    "sensitivity",
    "specificity",
    "npv",
    "ppv",
    "balanced_accuracy",
    "f1",
)
LOWER_IS_BETTER = ("bic",)


def get_metric(name: str) -> Column:
    """Look up a built-in metric by name."""
    if name not in BUILTIN_METRICS:
        raise ValueError(
            f"Unknown metric {name!r}; choose from {', '.join(BUILTIN_METRICS)}."
        )
    return BUILTIN_METRICS[name]()


def metric_columns(*names: str) -> list[Column]:
    """Return the given built-in metrics, each aliased to its name, for use in ``select``."""
    return [get_metric(name).alias(name) for name in names]
