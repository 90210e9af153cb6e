"""Expressions over vectors stored as ``array<double>`` columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddsmith.functions.columns import column, sql_double, string_array_literal
from oddsmith.functions.numbers import is_finite


def is_vector(col: str | Column, size: int) -> Column:
    """Check that an array has exactly ``size`` elements and that none is null, NaN or infinite."""
    col = column(col)
    return F.coalesce((F.size(col) == size) & F.forall(col, is_finite), F.lit(False))


def vector_literal(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal."""
    return F.expr(f"array({', '.join(map(sql_double, values))})")


def dot(left: str | Column, right: str | Column) -> Column:
    """Return the dot product of two vectors, or null if any element is null or the lengths differ."""
    products = F.zip_with(column(left), column(right), lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def name_at(index: str | Column, names: Sequence[str]) -> Column:
    """Look up the name for a 0-based vector index."""
    return string_array_literal(names)[column(index)]
