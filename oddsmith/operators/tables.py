"""Utilities for reshaping and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.functions.columns import column
from oddsmith.operators.joins import salted_join


def require_columns(
    df: DataFrame, columns: Iterable[str], source: str = "The table"
) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from ``df``."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise ValueError(f"{source} lacks the columns {', '.join(missing_cols)}.")


def filter_in(df: DataFrame, col_name: str, values: Iterable) -> DataFrame:
    """Keep rows where the column exactly matches one of ``values``. Nulls are filtered out."""
    return df.where(column(col_name).isin(*values))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, raising on unknown names so that a typo cannot cause data leakage."""
    require_columns(df, columns)
    return df.select(*(column(name) for name in df.columns if name not in columns))


def drop_by_prefix(df: DataFrame, prefix: str) -> DataFrame:
    return drop_columns(df, [name for name in df.columns if name.startswith(prefix)])


def assemble_features_and_label(
    df: DataFrame, label_col: str, keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Select ``label_col`` as ``label`` and assemble the remaining non-key columns into ``features``.

    Also returns the feature names in vector order.
    """
    require_columns(df, [label_col, *keys])
    feature_cols = [
        name for name in df.columns if name != label_col and name not in keys
    ]
    features = F.array(*(column(name).cast("double") for name in feature_cols))
    return (
        df.select(
            *keys,
            column(label_col).cast("int").alias("label"),
            features.alias("features"),
        ),
        feature_cols,
    )


def attach_label(
    df: DataFrame,
    labels_df: DataFrame,
    join_key: str,
    row_key: str | None = None,
    flag: str | None = None,
) -> DataFrame:
    """Left join the ``label`` column from ``labels_df``, which must have one row per join key.

    If ``df`` may have duplicate join keys, ``row_key`` names a column that distinguishes those rows for salting.
    ``flag`` names an optional match indicator column, which distinguishes unmatched keys from null labels.
    """
    lookup_df = labels_df.select(join_key, "label", F.lit(True).alias("_found"))
    joined_df = (
        salted_join(df, lookup_df, join_key, row_key, "left")
        if row_key
        else df.join(lookup_df, join_key, "left")
    )
    return (
        joined_df.withColumn(flag, F.isnotnull("_found")) if flag else joined_df
    ).drop("_found")


def union_by_name(tables: Mapping[str, DataFrame], columns: Sequence[str]) -> DataFrame:
    """Union the tables' ``columns`` by name, keeping duplicates and recording the table name in ``source``."""
    for source, df in tables.items():
        require_columns(df, columns, source)
    tagged_dfs = [
        df.select(F.lit(source).alias("source"), *map(column, columns))
        for source, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_cols`` values.

    Spark keeps only the top row per key in each partition before the shuffle, so hot keys do not cause skew.
    """
    window = Window.partitionBy(*keys).orderBy(*(F.desc(name) for name in order_cols))
    return (
        df.withColumn("_age", F.row_number().over(window))
        .where("_age = 1")
        .drop("_age")
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column in a single pass."""

    def is_missing(col_name: str, data_type: str):
        is_null = column(col_name).isNull()
        return (
            is_null | F.isnan(column(col_name))
            if data_type in ("float", "double")
            else is_null
        )

    count_exprs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(is_missing(name, data_type)).alias("missing"),
        )
        for name, data_type in df.dtypes
    ]
    return (
        df.agg(F.count("*").alias("n_rows"), F.array(*count_exprs).alias("counts"))
        .select("n_rows", F.inline("counts"))
        .select(
            "column_name",
            "n_rows",
            "missing",
            F.try_divide("missing", "n_rows").alias("missing_share"),
        )
    )
