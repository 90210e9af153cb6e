"""Validate CSV records against a schema, producing typed rows, quarantined records and a per-file report."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.execution import prepare_lookup_table, create_local_dataframe, materialize
from oddsmith.functions.columns import column, sql_identifier, sql_string
from oddsmith.sources.csv_folder import CsvFolder, is_top_level_csv
from oddsmith.sources.csv_records import unquote

# Values read as null. They must match the whole field and are case-sensitive.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
# Validation pattern for each type. Spark's casts alone would also accept " 12", "1d" or "yes".
VALUE_FORMATS = {
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "boolean": r"(?i:true|false)",
}
_METADATA_COLUMNS = ("path", "record_no", "positions")
# Records per chunk when counting a file's records to assign row IDs.
_STRETCH = 4096


@dataclass(frozen=True)
class CsvScan:
    """CSV records validated against a declared schema, which maps column names to types.

    Columns are resolved against each file's header. Extra columns and fields are ignored, and missing trailing
    fields are null. All outputs derive from ``checked``; materialize it first if more than one is needed.
    """

    schema: Mapping[str, str]
    paths: DataFrame
    checked: DataFrame

    @classmethod
    def of(cls, files: CsvFolder, schema: Mapping[str, str]) -> "CsvScan":
        """Plan the scan of ``files``. Supported types are ``string`` and those in ``VALUE_FORMATS``."""
        unsupported_types = set(schema.values()) - {"string", *VALUE_FORMATS}
        if unsupported_types:
            raise ValueError(
                f"CSV columns cannot have the types {', '.join(sorted(unsupported_types))}."
            )
        if reserved_names := set(schema) & {*_METADATA_COLUMNS, "misfits"}:
            raise ValueError(
                f"CSV columns cannot have the names {', '.join(sorted(reserved_names))}."
            )

        records_df = files.records(list(schema)).where(
            "record_no = 0 OR NOT array_contains(positions, 0)"
        )
        field_exprs = [
            f"get(fields, positions[{index}] - 1) AS {sql_identifier(name)}"
            for index, name in enumerate(schema)
        ]
        raw_df = records_df.selectExpr(*_METADATA_COLUMNS, *field_exprs).withColumns(
            {name: unquote(column(name)) for name in schema}
        )
        # Exploding a single-element array blocks predicate pushdown, which would re-parse the record for each field.
        return cls(
            schema,
            files.paths,
            raw_df.withColumn(
                "misfits", F.explode(F.array(_find_invalid_columns(schema)))
            ),
        )

    def rows(self) -> DataFrame:
        """Return ``path``, ``record_no`` and the typed values of every valid record."""
        cast_exprs = [
            f"if({_is_present(name)}, try_cast({sql_identifier(name)} AS {data_type}), NULL) AS {sql_identifier(name)}"
            for name, data_type in self.schema.items()
        ]
        return self.checked.where("record_no > 0 AND size(misfits) = 0").selectExpr(
            "path", "record_no", *cast_exprs
        )

    def numbered_rows(self) -> DataFrame:
        """Return ``rows`` with a leading 1-based ``row_id`` in path and record order, without a global sort.

        The ID is the record number, plus the valid rows of earlier files, minus the preceding invalid records in
        the same file.
        """
        chunk_id = F.expr(f"record_no DIV {_STRETCH}").alias("_stretch")
        is_invalid = F.size("misfits") > 0
        agg_exprs = F.count_if(~is_invalid).alias("good"), F.collect_list(
            F.when(is_invalid, F.col("record_no"))
        ).alias("_bad")
        records_df = self.checked.where("record_no > 0")
        chunks_df = materialize(
            records_df.groupBy("path", chunk_id).agg(
                F.min("record_no").alias("first"), *agg_exprs
            )
        )
        # This collects only one entry per file to the driver, like the file listing.
        row_counts = dict(sorted(chunks_df.groupBy("path").sum("good").collect()))
        file_offsets = zip(row_counts, accumulate(row_counts.values(), initial=0))
        chunks_df = chunks_df.join(
            create_local_dataframe(
                records_df.sparkSession, file_offsets, "path string, earlier bigint"
            ),
            "path",
        )
        offset_in_file = "sum(good) OVER (PARTITION BY path ORDER BY _stretch) - good"
        offsets_df = chunks_df.selectExpr(
            "path",
            "_stretch",
            "_bad",
            f"earlier + {offset_in_file} + 1 - first AS _shift",
        )
        valid_df = self.rows()
        row_id = F.expr(
            "record_no + _shift - size(filter(_bad, n -> n < record_no)) AS row_id"
        )
        joined_df = valid_df.select("*", chunk_id).join(
            prepare_lookup_table(offsets_df), ["path", "_stretch"]
        )
        return joined_df.select(row_id, *map(column, valid_df.columns))

    def quarantine(self) -> DataFrame:
        """Return invalid records with their raw fields, invalid field count, and first invalid field by column name."""
        raw_fields = F.create_map(
            *(part for name in self.schema for part in (F.lit(name), column(name)))
        )
        first_invalid_col = F.col("misfits")[0]
        return self.checked.where("record_no > 0 AND size(misfits) > 0").select(
            "path",
            "record_no",
            F.size("misfits").alias("bad_fields"),
            first_invalid_col.alias("bad_column"),
            raw_fields[first_invalid_col].alias("bad_value"),
            *map(column, self.schema),
        )

    def report(self) -> DataFrame:
        """Return each file's ``status``, with its ``missing_columns`` if rejected or record counts if accepted."""
        indexed_cols = sorted((name, index) for index, name in enumerate(self.schema))
        missing_exprs = [
            f"if(min(positions[{index}]) = 0, {sql_string(name)}, NULL)"
            for name, index in indexed_cols
        ]
        file_stats_df = self.checked.groupBy("path").agg(
            F.expr(f"concat_ws(',', {', '.join(missing_exprs)}) AS missing"),
            F.count_if(F.expr("record_no > 0")).alias("records"),
            F.count_if(F.expr("record_no > 0 AND size(misfits) > 0")).alias(
                "bad_records"
            ),
        )
        missing_cols = F.coalesce("missing", F.lit(",".join(sorted(self.schema))))
        status = (
            F.when(~is_top_level_csv(F.col("path")), "skipped")
            .when(missing_cols != "", "rejected")
            .otherwise("accepted")
        )
        return self.paths.join(file_stats_df, "path", "left").select(
            "path",
            status.alias("status"),
            F.when(status == "rejected", missing_cols).alias("missing_columns"),
            *(
                F.when(status == "accepted", F.col(name)).alias(name)
                for name in ("records", "bad_records")
            ),
        )


def _is_present(name: str) -> str:
    return f"{sql_identifier(name)} NOT IN ({', '.join(map(sql_string, NULL_MARKERS))})"


def _find_invalid_columns(schema: Mapping[str, str]) -> Column:
    """Return the sorted names of the columns whose value is present but invalid for the declared type."""
    check_exprs = ["array()"]
    for name, data_type in sorted(schema.items()):
        if data_type in VALUE_FORMATS:
            pattern = sql_string(rf"\A{VALUE_FORMATS[data_type]}\z")
            is_valid = f"{sql_identifier(name)} RLIKE {pattern} AND try_cast({sql_identifier(name)} AS {data_type}) IS NOT NULL"
            check_exprs.append(
                f"if(NOT ({is_valid}) AND {_is_present(name)}, array({sql_string(name)}), array())"
            )
    return F.expr(f"flatten(array({', '.join(check_exprs)}))").cast("array<string>")
