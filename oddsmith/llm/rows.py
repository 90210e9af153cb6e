"""Helpers for passing input rows through an operator, regardless of their schema or ids."""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from oddsmith.execution import materialize
from oddsmith.functions.columns import column
from oddsmith.llm.arrays import SLICE_BYTES, combine_chunks, slice_by_bytes
from oddsmith.operators.joins import salted_join


def to_valid_utf8(name: str) -> Column:
    """Cast a column to string, substituting the replacement character for invalid UTF-8 bytes."""
    return F.make_valid_utf8(column(name).cast("string"))


def make_text_udf(
    batch_fn: Callable[..., Sequence], schema: str, batch_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column and any additional columns, and returns a struct.

    ``batch_fn`` receives column slices with about ``batch_bytes`` bytes of text, and returns one array per field.
    """
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        results = (
            batch_fn(*(values[batch] for values in columns))
            for batch in slice_by_bytes(columns[0], batch_bytes)
        )
        structs = [
            pa.record_batch(list(result), schema=arrow_schema).to_struct_array()
            for result in results
        ]
        # Spark reuses its Python workers, which would otherwise retain their peak memory across jobs.
        pa.default_memory_pool().release_unused()
        return combine_chunks(pa.chunked_array(structs, pa.struct(arrow_schema)))

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(apply_in_batches, return_type).asNondeterministic()


class PreservedColumns:
    """Gives the input columns positional aliases in ``rows`` to avoid name collisions with working columns."""

    def __init__(self, table: DataFrame, **working_columns: Column):
        self._names = {
            f"carried_{position}": name for position, name in enumerate(table.columns)
        }
        self.rows = table.select("*", *working_columns.values()).toDF(
            *self._names, *working_columns
        )

    def restore(self, df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
        """Restore the original columns and add ``results``. A result replaces any columns with the same name."""
        pending = {name.lower(): result.alias(name) for name, result in results.items()}
        result_names, columns = set(pending), []
        for alias, name in self._names.items():
            if name.lower() not in result_names:
                columns.append(F.col(alias).alias(name))
            elif name.lower() in pending:
                columns.append(pending.pop(name.lower()))
        return df.select(*columns, *pending.values())

    def restore_with_fields(
        self, df: DataFrame, result: Column, **field_aliases: str
    ) -> DataFrame:
        """Like ``restore``, but use the fields of a struct column as the results."""
        df = df.withColumn("result", result)
        fields = df.schema["result"].dataType.names
        return self.restore(
            df,
            {
                field_aliases.get(field, field): F.col("result")[field]
                for field in fields
            },
        )


def with_struct_fields(table: DataFrame, result: Column) -> DataFrame:
    """Add the fields of a struct to a table as top-level columns."""
    preserved = PreservedColumns(table, result=result)
    return preserved.restore_with_fields(preserved.rows, F.col("result"))


class KeyedTable(PreservedColumns):
    """Adds ``id``, ``content`` and a unique bigint ``key`` that increases with the id.

    Unique integer ids are used as keys directly. Otherwise the rows are sorted by id and content, nulls last, and
    assigned surrogate keys.
    """

    def __init__(self, table: DataFrame, id_column: str, content: Column):
        super().__init__(table, id=column(id_column), content=content)
        null_or_duplicate_ids = (
            self.rows.groupBy("id").count().where("id IS NULL OR count > 1")
        )
        self._ids_are_keys = (
            isinstance(self.rows.schema["id"].dataType, IntegralType)
            and not null_or_duplicate_ids.count()
        )
        if self._ids_are_keys:
            self.rows = self.rows.withColumn("key", F.col("id").cast("bigint"))
        else:
            sorted_df = self.rows.orderBy(
                F.asc_nulls_last("id"), F.asc_nulls_last("content")
            )
            self.rows = materialize(
                sorted_df.withColumn("key", F.monotonically_increasing_id())
            )

    def joined_with(self, results: DataFrame) -> DataFrame:
        """Left join the rows with ``results`` on ``key``. A shuffle hash join avoids sorting the content."""
        return self.rows.join(results.hint("shuffle_hash"), "key", "left")

    def with_component_ids(self, components: DataFrame) -> DataFrame:
        """Add ``component_id``, the original id of the component's key, to rows of ``key`` and ``component``."""
        if self._ids_are_keys:
            return components.withColumn(
                "component_id", F.col("component").cast(self.rows.schema["id"].dataType)
            )
        id_lookup = self.rows.select(
            F.col("key").alias("component"), F.col("id").alias("component_id")
        )
        return salted_join(components, id_lookup, "component", "key")
