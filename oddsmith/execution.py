"""Checkpointing, partitioning and size-check utilities shared by multi-step jobs."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsmith.sources.filesystem import (
    escape_glob,
    list_files,
    create_scratch_folder,
    scratch_scope,
)

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 16 << 20
PARTITIONS_PER_TASK = 12
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared scratch folder and read them back, truncating the lineage.

    Unlike a cache, the Parquet copy survives executor loss, and downstream steps read only the columns they use.
    """
    return _checkpoint_to_parquet(
        rows, create_scratch_folder(rows.sparkSession, "table")
    )


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step job and clean up its intermediate data.

    Shuffle files are deleted after each step, and intermediate tables when the job ends.
    """
    folder = create_scratch_folder(spark, "table")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark):
            return _checkpoint_to_parquet(compute(), folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def _checkpoint_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(
        escape_glob(f"{folder}/rows")
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. An already cached DataFrame stays cached."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def spread(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores ahead of expensive work, if it would use fewer than half of them."""
    num_cores = core_count(scan_df.sparkSession)
    return (
        scan_df.repartition(num_cores)
        if 2 * scan_df.rdd.getNumPartitions() < num_cores
        else scan_df
    )


def repartition_round_robin(
    rows: DataFrame, part: str, num_partitions: int
) -> DataFrame:
    """Assign small logical partitions to tasks round-robin, using the 0-based partition IDs in column ``part``.

    Starting a Python task costs about as much as processing one logical partition, and a shuffle creates a block
    per mapper-reducer pair. Each task therefore processes several partitions sequentially, and the task count is
    a multiple of the core count, capped at ``num_partitions``.
    """
    num_cores = core_count(rows.sparkSession)
    num_tasks = min(
        num_partitions,
        num_cores * math.ceil(num_partitions / (num_cores * PARTITIONS_PER_TASK)),
    )
    return rows.repartitionById(max(num_tasks, 1), part)


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` if it exceeds ``limit`` rows to protect driver memory."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Found more than {limit} {description}.")
    return collected


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table for a join, adding a broadcast hint if it is within the row and byte limits."""
    metrics = Observation()
    folder = create_scratch_folder(rows.sparkSession, "lookup")
    df = _checkpoint_to_parquet(
        rows.observe(metrics, F.count("*").alias("rows")), folder
    )
    size_bytes = sum(file.size for file in list_files(rows.sparkSession, folder))
    return (
        F.broadcast(df)
        if metrics.get["rows"] <= MAX_BROADCAST_ROWS
        and size_bytes <= MAX_BROADCAST_BYTES
        else df
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side results, such as coefficients, readable without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently so that they share the cluster, and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
