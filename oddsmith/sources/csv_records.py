"""Parse CSV files into numbered records, resolving columns against each file's header.

Dialect: fields are comma-separated, and a double-quoted field may contain commas, line breaks and doubled
quotes. Backslash is not an escape character. Lines end in LF or CRLF, and empty lines are skipped.

``spark.read.csv`` is unsuitable for a folder of such files. It maps the columns of all files by position, does
not expose record numbers, and reads a multiline file in a single task regardless of size. Here, small files are
parsed whole by a single task, and large files are read in parallel splits and reassembled into records.

Both parsers return ``path``, ``record_no`` (0 for the header), the record's ``fields``, and the 1-based
``positions`` of the requested columns in the file's header (0 for a missing column).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from oddsmith.execution import prepare_lookup_table, materialize
from oddsmith.functions.columns import evaluate_once, string_array_literal

# A quote opens only at the start of a field. An unterminated quote extends to the end of the input.
_FIELD = r'(?:"[^"]*"?)*+[^,\n]*'
_RECORD = rf"(?!\r?(?:\n|\z)){_FIELD}(?:,{_FIELD})*+"
_ENDS_INSIDE_QUOTES = rf'\A(?:{_FIELD},)*+(?:"[^"]*")*+"'
_BYTE_ORDER_MARK = "\ufeff"


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted element of ``fields`` and unescape its doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_whole_files(files_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse records from a DataFrame with one row per file and the columns ``path`` and ``content``."""
    content = F.col("content").cast("string")
    text = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    return (
        files_df.select(
            "path", F.regexp_extract_all(text, F.lit(_RECORD), 0).alias("records")
        )
        .select(
            "path", _find_column_positions(F.get("records", 0), column_names), "records"
        )
        .select(
            "path",
            "positions",
            F.posexplode_outer("records").alias("record_no", "text"),
        )
        .where(F.col("record_no").isNotNull())
        .select(
            "path",
            "positions",
            F.col("record_no").cast("bigint"),
            _split_fields(F.col("text")).alias("fields"),
        )
    )


def parse_split_files(lines_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse records from lines with the columns ``path``, ``split``, ``line`` (order in the split) and ``text``.

    A split may start inside a quoted field, so its lines are parsed speculatively for both start states. The
    actual states are then resolved by chaining each file's splits. This is the only step that spans a whole
    file, and it processes just one row per split.
    """
    speculative_df = materialize(_with_speculative_quote_states(lines_df))
    resolved_df = (
        speculative_df.join(
            prepare_lookup_table(_resolve_split_start_states(speculative_df)),
            ["path", "split"],
        )
        .withColumns(
            {name: _select_by_start_state(name) for name in ("open", "ended", "whole")}
        )
        .where(F.col("open") | ~_is_blank())
        .withColumn("record_no", F.expr("records_before + ended - int(NOT open)"))
    )
    # The first predicate is implied by the second, but lets Parquet pushdown skip all but the start of each split.
    header_lines_df = resolved_df.where(
        "(ended_if_outside <= 1 OR ended_if_inside <= 1) AND record_no = 0"
    )
    headers_df = _merge_multiline_records(header_lines_df).select(
        "path", _find_column_positions(F.col("text"), column_names)
    )
    records_df = _merge_multiline_records(resolved_df).join(
        prepare_lookup_table(headers_df), "path"
    )
    return records_df.select(
        "path", "positions", "record_no", _split_fields(F.col("text")).alias("fields")
    )


def _with_speculative_quote_states(lines_df: DataFrame) -> DataFrame:
    """Add each line's parser state for a split starting outside (``_if_outside``) or inside (``_if_inside``) quotes.

    The state is whether a quote is ``open`` after the line, how many of the split's records have ``ended`` up to
    and including it, and whether the line is a ``whole`` record.
    """
    split_window = Window.partitionBy("path", "split").orderBy("line")
    line_states = {
        "open_if_outside": F.col("text").rlike(_ENDS_INSIDE_QUOTES),
        "open_if_inside": F.concat(F.lit('"'), "text").rlike(_ENDS_INSIDE_QUOTES),
    }
    state_cols = {}
    for start_state in ("outside", "inside"):
        is_closed = ~F.col(f"open_if_{start_state}")
        state_cols[f"ended_if_{start_state}"] = F.count_if(
            is_closed & ~_is_blank()
        ).over(_cumulative_window(split_window))
        state_cols[f"whole_if_{start_state}"] = is_closed & F.lag(
            is_closed, default=start_state == "outside"
        ).over(split_window)
    return _propagate_quote_state(
        lines_df.withColumns(line_states), _cumulative_window(split_window)
    ).withColumns(state_cols)


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Assemble the ``text`` of each record. Only the lines of multiline records are shuffled."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line", "text")))[
        "text"
    ]
    multiline_df = (
        lines_df.where("NOT whole")
        .groupBy("path", "record_no")
        .agg(F.array_join(sorted_lines, "\n").alias("text"))
    )
    return lines_df.where("whole").select(multiline_df.columns).union(multiline_df)


def _resolve_split_start_states(speculative_df: DataFrame) -> DataFrame:
    """Compute each split's initial quote state (``starts_inside``) and record offset (``records_before``)."""
    file_window = Window.partitionBy("path").orderBy("split")
    state_cols = [
        name
        for name in speculative_df.columns
        if name.startswith(("open_if_", "ended_if_"))
    ]
    splits_df = speculative_df.groupBy("path", "split").agg(
        *(F.max_by(name, "line").alias(name) for name in state_cols)
    )
    record_count = _select_by_start_state("ended")
    return (
        _propagate_quote_state(splits_df, _cumulative_window(file_window))
        .withColumn(
            "starts_inside", F.lag("open_if_outside", default=False).over(file_window)
        )
        .select(
            "path",
            "split",
            "starts_inside",
            (F.sum(record_count).over(file_window) - record_count).alias(
                "records_before"
            ),
        )
    )


def _propagate_quote_state(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert ``open_if_outside`` and ``open_if_inside`` from per-segment to cumulative states over ``window``.

    The columns indicate whether a quote is open after a segment (a line or split), given the state before it.
    A segment preserves the state, toggles it, or resets it to a fixed value, so the cumulative state is
    determined by the last reset and the parity of the toggles since then.
    """
    open_if_outside = F.col("open_if_outside")
    open_if_inside = F.col("open_if_inside")
    toggle_parity = F.col("flipped")
    base_state = F.col("settled")
    return (
        segments_df.withColumn(
            "flipped",
            F.count_if(open_if_outside & ~open_if_inside).over(window) % 2 == 1,
        )
        .withColumn(
            "settled",
            F.last(
                F.when(
                    open_if_outside == open_if_inside, open_if_outside != toggle_parity
                ),
                ignorenulls=True,
            ).over(window),
        )
        .withColumn(
            "open_if_outside", F.coalesce(base_state, F.lit(False)) != toggle_parity
        )
        .withColumn(
            "open_if_inside", F.coalesce(base_state, F.lit(True)) != toggle_parity
        )
        .drop("flipped", "settled")
    )


def _select_by_start_state(prefix: str) -> Column:
    return F.when(F.col("starts_inside"), F.col(f"{prefix}_if_inside")).otherwise(
        F.col(f"{prefix}_if_outside")
    )


def _is_blank() -> Column:
    return F.col("text").isin("", "\r")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _split_fields(record: Column) -> Column:
    line = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1)


def _find_column_positions(header: Column, column_names: Sequence[str]) -> Column:
    def find_positions(header_names: Column) -> Column:
        return F.transform(
            string_array_literal(column_names),
            lambda name: F.array_position(header_names, name).cast("int"),
        )

    return evaluate_once(
        F.transform(_split_fields(header), unquote), find_positions
    ).alias("positions")
