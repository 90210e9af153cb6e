"""Helpers for column references, SQL literals and value recoding."""

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str | Column) -> Column:
    """Reference a column by its literal name. Unlike in ``F.col``, dots and backticks have no special meaning."""
    return name if isinstance(name, Column) else F.col(sql_identifier(name))


def sql_identifier(name: str) -> str:
    """Quote and escape a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Return a SQL string literal, hex-encoding text with special characters to prevent SQL injection."""
    return (
        f"'{text}'"
        if re.fullmatch(r"[\w #&./<>-]*", text)
        else f"string(X'{text.encode().hex()}')"
    )


def sql_double(value: float | None) -> str:
    """Return a lossless SQL expression for a double, including null, NaN and infinity."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def string_array_literal(strings: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal in one JVM call, whereas ``F.lit`` makes several per element."""
    return F.expr(
        f"cast(array({', '.join(map(sql_string, strings))}) AS array<string>)"
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def map_values(col: str | Column, mapping: Mapping) -> Column:
    """Recode values. Unmapped values pass through if the mapping preserves the type, and become null otherwise."""
    col = column(col)
    preserves_type = all(
        type(old) is type(new) for old, new in mapping.items() if new is not None
    )
    recoded = col if preserves_type else F.lit(None)
    for old, new in mapping.items():
        recoded = F.when(col == old, new).otherwise(recoded)
    return recoded


def bool_to_int(flag: str | Column) -> Column:
    """Cast a boolean to 1 or 0, preserving nulls."""
    return column(flag).cast("int")


def as_category(col: str | Column) -> Column:
    """Cast values to the strings used to sort and name categorical levels."""
    return column(col).cast("string")


def indicator(col: str | Column, level: str) -> Column:
    """Return 1.0 where the value equals ``level`` and 0.0 otherwise, including for nulls."""
    return as_category(col).eqNullSafe(level).cast("double")
