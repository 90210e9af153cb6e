"""Column functions for text length statistics and for parsing category JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddsmith.functions.columns import column, evaluate_once, sql_identifier

# Words are delimited by Unicode whitespace and the four ASCII separators, as in Python's str.split().
_WORD_PATTERN = r"(?U)[^\s\x1c-\x1f]+"
_PRINTABLE_ASCII_PATTERN = r"\A[ -~]*+\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def word_count(text: str | Column) -> Column:
    """Count words, returning 0 for blank text and null for null input."""
    text = column(text)
    # Fast path: space is the only delimiter in printable ASCII, and a single-character split is twice as fast.
    ascii_count = F.size(F.array_remove(F.split(text, " "), ""))
    return F.when(text.rlike(_PRINTABLE_ASCII_PATTERN), ascii_count).otherwise(
        F.regexp_count(text, F.lit(_WORD_PATTERN))
    )


def char_length(text: str | Column) -> Column:
    """Count Unicode code points, without trimming or normalizing."""
    return F.length(column(text))


def json_string(json_col: str | Column, key: str) -> Column:
    """Extract the string value of a top-level key, or null if the JSON is invalid or the key has no string value."""
    # Spark ignores content after the first JSON value. Wrap the input in a two-element array to reject such content.
    wrapped_json = F.concat(F.lit("["), column(json_col), F.lit(",null]"))
    parsed = F.from_json(
        wrapped_json,
        f"array<struct<{sql_identifier(key)}: variant>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_string(items: Column) -> Column:
        value = F.get(items, 0)[key]
        return F.when(
            (F.size(items) == 2) & (F.schema_of_variant(value) == "STRING"),
            value.cast("string"),
        )

    return evaluate_once(parsed, extract_string)


def parent_category(json_col: str | Column) -> Column:
    """Extract the first segment of the category JSON's ``slug``, e.g. ``games`` from ``games/tabletop``."""
    return F.substring_index(json_string(json_col, "slug"), "/", 1)
