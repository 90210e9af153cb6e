"""Exact row numbering and order statistics without sorting an entire group in a single task.

Sampled keys define range buckets of roughly equal size. Per-bucket row counts give each bucket's offset, so
rows only need to be sorted within their bucket. The sample affects load balancing but never the result.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate, repeat

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from oddsmith.execution import (
    collect_at_most,
    core_count,
    prepare_lookup_table,
    create_local_dataframe,
)
from oddsmith.operators.joins import join_null_safe

ROWS_PER_RANGE = 1_000_000
MAX_RANGES = 65_536
_RANGES_PER_CORE = 16


def add_row_numbers(
    df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, in ascending order of ``order_cols``.

    ``df`` is scanned several times, so it should be persisted or cheap to recompute.
    """
    bucketed_df = _assign_range_buckets(df, order_cols)
    offsets_df = _range_sizes(bucketed_df, group_cols).drop("_size", "_total")
    return _add_group_positions(
        bucketed_df, offsets_df, order_cols, group_cols
    ).withColumnRenamed("_position", output_col)


def get_keys_at_positions(
    df: DataFrame,
    key: str,
    group_cols: Sequence[str],
    positions_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return each group's values at the requested positions in ``key`` order, as a sorted ``keys`` array.

    ``positions_fn`` maps a group's row count to an array of 1-based positions. Only buckets that contain a
    requested position are shuffled. Groups too small to contain any of the positions are omitted.
    """
    bucketed_df = _assign_range_buckets(df.select(*group_cols, key), [key])

    def is_in_bucket(position: Column) -> Column:
        return (position - F.col("_before")).between(1, F.col("_size"))

    target_buckets_df = (
        _range_sizes(bucketed_df, group_cols)
        .withColumn("_wanted", F.filter(positions_fn(F.col("_total")), is_in_bucket))
        .where(F.size("_wanted") > 0)
    )
    return (
        _add_group_positions(bucketed_df, target_buckets_df, [key], group_cols)
        .where(F.array_contains("_wanted", F.col("_position")))
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list(key)).alias("keys"))
    )


def _assign_range_buckets(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add ``_range``, an order-preserving bucket ID: the number of sampled keys at or below the row's sort key."""
    sort_key = F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])
    keys_df = df.select(sort_key.alias("key"))
    n_rows = keys_df.count()
    n_buckets = min(
        MAX_RANGES,
        max(core_count(df.sparkSession) * _RANGES_PER_CORE, n_rows // ROWS_PER_RANGE),
    )
    sample_df = keys_df.sample(min(1.0, n_buckets / max(n_rows, 1)), seed=0)
    bounds_json = sample_df.agg(F.to_json(F.sort_array(F.collect_set("key")))).first()[
        0
    ]
    bounds = F.from_json(F.lit(bounds_json), ArrayType(keys_df.schema["key"].dataType))

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    step_sizes = F.lit([1 << bit for bit in range(n_buckets.bit_length(), -1, -1)])
    return df.withColumn(
        "_range", F.aggregate(step_sizes, F.lit(0), binary_search_step)
    )


def _range_sizes(bucketed_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the row count (``_size``), offset (``_before``) and group size (``_total``) per group and bucket."""
    sizes_df = bucketed_df.groupBy(*group_cols, "_range").agg(
        F.count("*").alias("_size")
    )
    if not group_cols:
        bucket_sizes = dict(sorted(collect_at_most(sizes_df, 2 * MAX_RANGES, "ranges")))
        *offsets, total = accumulate(bucket_sizes.values(), initial=0)
        bucket_stats = zip(bucket_sizes, bucket_sizes.values(), offsets, repeat(total))
        return create_local_dataframe(
            bucketed_df.sparkSession,
            bucket_stats,
            "_range int, _size bigint, _before bigint, _total bigint",
        )
    group_window = Window.partitionBy(*group_cols)
    return sizes_df.withColumns(
        {
            "_before": F.sum("_size").over(group_window.orderBy("_range"))
            - F.col("_size"),
            "_total": F.sum("_size").over(group_window),
        }
    )


def _add_group_positions(
    bucketed_df: DataFrame,
    offsets_df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Keep rows whose bucket is in ``offsets_df`` and add each row's ``_position`` within its group."""
    bucket_window = Window.partitionBy(*group_cols, "_range").orderBy(*order_cols)
    return (
        join_null_safe(
            bucketed_df, prepare_lookup_table(offsets_df), [*group_cols, "_range"]
        )
        .withColumn("_position", F.col("_before") + F.row_number().over(bucket_window))
        .drop("_range", "_before")
    )
