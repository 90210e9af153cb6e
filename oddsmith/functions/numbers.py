"""Arithmetic helpers that return null for undefined results instead of raising an error or returning NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddsmith.functions.columns import column


def is_finite(value: str | Column) -> Column:
    """Return false for NaN and infinite values. Relies on Spark ordering NaN above every other number."""
    return F.abs(column(value)) < float("inf")


def finite_or_null(value: str | Column) -> Column:
    return F.when(is_finite(value), column(value))


def round_score(value: str | Column, decimals: int) -> Column:
    """Round to ``decimals`` places using half-even rounding."""
    return F.bround(column(value), decimals)


def rounded_ratio(
    numerator: str | Column, denominator: str | Column, decimals: int = 2
) -> Column:
    """Divide with half-even rounding, returning null if the denominator is 0 or the quotient is not finite."""
    return round_score(
        finite_or_null(F.try_divide(column(numerator), column(denominator))), decimals
    )


def ratio_or_zero(numerator: str | Column, denominator: str | Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(column(numerator), column(denominator)), F.lit(0.0))


def clip_error(error: str | Column, mean: str | Column) -> Column:
    """Clip a symmetric error so that mean +/- error stays within [0, 1]. Return null if either input is null."""
    error, mean = column(error), column(mean)
    return F.when(error.isNotNull() & mean.isNotNull(), F.least(error, mean, 1 - mean))


def sigmoid(score: str | Column) -> Column:
    return 1 / (1 + F.exp(-column(score)))
