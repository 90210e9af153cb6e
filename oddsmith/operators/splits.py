"""Hold-out splits, cross-validation folds and class weights.

Assignments depend only on a unique key column, never on partitioning or row order. Exact assignments first
find the few boundary keys and then compare each row against them, which avoids shuffling the full rows.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from oddsmith.execution import cached, prepare_lookup_table
from oddsmith.functions.columns import sql_identifier
from oddsmith.operators.ordering import join_null_safe, get_keys_at_positions

TRAIN, TEST = "train", "test"

# Hex digits added to the digest prefix per search step, until few enough rows remain to sort on the driver.
_DIGITS_PER_STEP = 3
MAX_ROWS_TO_SORT = 20_000


def exact_holdout_split(
    rows: DataFrame, key: str, test_fraction: float, seed: int
) -> Column:
    """Return a column that is ``'test'`` for the first ``test_fraction`` of rows, rounded up, else ``'train'``.

    Rows are ordered by the MD5 digest of ``'<seed>:<key>'``. The returned expression is only valid for
    ``rows``, since different data would have a different cutoff.
    """
    fraction = _to_exact_fraction(test_fraction)
    sort_key = F.struct(_digest(key, seed).alias("digest"), F.col(key).alias("key"))
    last_test_row = _nth_by_digest(
        rows.select(sort_key.alias("place")).select("place.*"),
        lambda n: math.ceil(fraction * n),
    )
    if last_test_row is None:
        return F.lit(TRAIN)
    cutoff = F.struct(
        F.lit(last_test_row.digest).alias("digest"),
        F.lit(last_test_row.key).alias("key"),
    )
    return F.when(sort_key <= cutoff, TEST).otherwise(TRAIN)


def stable_hash_split(key: str, test_fraction: float, seed: int) -> Column:
    """Assign about ``test_fraction`` of keys to ``'test'``. A row's assignment is independent of other rows."""
    threshold = f"{math.floor(_to_exact_fraction(test_fraction) * 16**32):032x}"
    return F.when(_digest(key, seed) < threshold, TEST).otherwise(TRAIN)


class StratifiedFolds:
    """Unshuffled folds, numbered from 0, that preserve class proportions within each group.

    The rows of each label are split in ``key`` order into contiguous blocks whose sizes differ by at most 1,
    larger blocks first.
    """

    def __init__(
        self, rows: DataFrame, key: str, n_folds: int, group_cols: Sequence[str] = ()
    ):
        if n_folds < 2:
            raise ValueError("Cross-validation needs at least 2 folds.")
        self.key = key
        self.folds = n_folds
        self.strata = [*group_cols, "label"]
        with cached(rows.select(*self.strata, key)) as keys_df:
            boundaries_df = get_keys_at_positions(
                keys_df, key, self.strata, self._first_positions
            )
            self._starts = prepare_lookup_table(
                boundaries_df.withColumnRenamed("keys", "_starts")
            )

    def assign(self, rows: DataFrame, name: str = "fold") -> DataFrame:
        """Add each row's fold index, computed as the number of fold boundaries at or below its key."""
        boundary_checks = [
            f"if(get(_starts, {fold}) <= {sql_identifier(self.key)}, 1, 0)"
            for fold in range(self.folds - 1)
        ]
        joined_df = join_null_safe(rows, self._starts, self.strata, "left")
        return joined_df.withColumn(name, F.expr(" + ".join(boundary_checks))).drop(
            "_starts"
        )

    def _first_positions(self, n: Column) -> Column:
        base_size = F.call_function("div", n, F.lit(self.folds))
        remainder = n % self.folds
        fold_indices = F.sequence(F.lit(1), F.lit(self.folds - 1))
        return F.transform(
            fold_indices, lambda fold: fold * base_size + F.least(fold, remainder) + 1
        )


def assign_stratified_folds(
    rows: DataFrame, key: str, n_folds: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a ``fold`` column. See ``StratifiedFolds`` for how rows are assigned."""
    return StratifiedFolds(rows, key, n_folds, group_cols).assign(rows)


def add_balanced_weights(rows: DataFrame) -> DataFrame:
    """Add a ``weight`` of n / (2 * class count), so that both classes have the same total weight."""
    n, n_positives = rows.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    class_count = F.when(F.col("label") == 1, n_positives).otherwise(n - n_positives)
    return rows.withColumn("weight", F.try_divide(F.lit(n / 2), class_count))


def _digest(key: str, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def _to_exact_fraction(test_fraction: float) -> Fraction:
    """Convert to an exact decimal fraction to avoid floating-point error, so 0.7 of 10 rows is exactly 7."""
    if not 0 < test_fraction < 1:
        raise ValueError("The test share must lie strictly between 0 and 1.")
    return Fraction(str(test_fraction))


def _nth_by_digest(
    digests_df: DataFrame, position_fn: Callable[[int], int]
) -> Row | None:
    """Return the row at the 1-based position ``position_fn(row_count)`` in digest order.

    Digests are uniformly distributed, so each prefix extension narrows the search to about 1/4096 of the rows.
    """
    prefix, position = "", None
    while True:
        digits = F.substring("digest", len(prefix) + 1, _DIGITS_PER_STEP)
        bucket_sizes = sorted(digests_df.groupBy(digits).count().collect())
        if not bucket_sizes:
            return None
        if position is None:
            position = position_fn(sum(size for _, size in bucket_sizes))
        for next_digits, size in bucket_sizes:
            if position <= size:
                break
            position -= size
        prefix += next_digits
        digests_df = digests_df.where(F.col("digest").startswith(prefix))
        if size <= MAX_ROWS_TO_SORT:
            return sorted(digests_df.collect())[position - 1]
        if not next_digits:
            raise ValueError("An exact split needs a key without repeats.")
