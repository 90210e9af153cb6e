"""Null-safe equi-joins and salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.execution import prepare_lookup_table

# Keys with more rows than this are salted to spread them across multiple tasks.
MAX_ROWS_PER_KEY = 500_000
# Expected number of rows sampled during hot key detection for a key with exactly MAX_ROWS_PER_KEY rows.
_EXPECTED_SAMPLES_AT_LIMIT = 100


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, so null keys match each other as they do in ``groupBy``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, row_key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join an arbitrarily skewed ``df`` to a ``lookup`` of any size with one row per ``join_key``.

    Hot keys are detected by sampling. Their rows are salted by hashing ``row_key``, which must be unique within
    each key, and the matching lookup rows are replicated once per salt value.
    """
    key_hash = F.xxhash64(F.col(join_key).try_cast(lookup.schema[join_key].dataType))
    sample_df = df.sample(
        min(1.0, _EXPECTED_SAMPLES_AT_LIMIT / MAX_ROWS_PER_KEY), seed=0
    )
    salt_counts = sample_df.groupBy(key_hash.alias("_digest")).agg(
        F.ceil(F.count("*") / _EXPECTED_SAMPLES_AT_LIMIT).alias("_parts")
    )
    hot_keys = prepare_lookup_table(salt_counts.where("_parts > 1"))

    def add_salt_count(side: DataFrame) -> DataFrame:
        return (
            side.withColumn("_digest", key_hash)
            .join(hot_keys, "_digest", "left")
            .fillna({"_parts": 1})
        )

    salted_df = add_salt_count(df).withColumn(
        "_part", F.pmod(F.xxhash64(row_key), F.col("_parts"))
    )
    replicated_lookup = add_salt_count(lookup).withColumn(
        "_part", F.explode(F.expr("sequence(0, _parts - 1)"))
    )
    return salted_df.join(replicated_lookup, ["_digest", "_part", join_key], how).drop(
        "_digest", "_part", "_parts"
    )
