"""Tests for row numbering, train/test splits, stratified folds and class weights."""

import hashlib
import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from oddsmith import execution
from oddsmith.execution import create_local_dataframe
from oddsmith.operators import splits
from oddsmith.operators.ordering import add_row_numbers
from tests.comparing import values


@pytest.fixture
def lopsided(spark):
    """Return skewed data with sparse keys, one group holding half the rows, a null group, and single-row groups."""
    return spark.range(3000, numPartitions=7).selectExpr(
        "if(id % 100 = 0, id * 1000000000000, -id) AS key",
        "CASE WHEN id < 5 THEN string(id) WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 = 0 THEN 'cold' END AS kind",
        "int(hash(id) % 5 = 0) AS label",
    )


@pytest.mark.parametrize("broadcast_rows", [execution.MAX_BROADCAST_ROWS, 2])
def test_row_numbers_and_folds_match_window_functions(
    lopsided, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", broadcast_rows)
    numbered_df = add_row_numbers(lopsided, ["label", "key"], ["kind"], "n")
    assert (
        values(
            numbered_df.selectExpr(
                "n = row_number() OVER (PARTITION BY kind ORDER BY label, key)"
            )
        )
        == [True] * 3000
    )
    folds_df = splits.assign_stratified_folds(lopsided, "key", 15, ["kind"])
    matches_df = folds_df.selectExpr(
        "fold + 1 = ntile(15) OVER (PARTITION BY kind, label ORDER BY key)"
    )
    assert values(matches_df) == [True] * 3000


def test_rare_label_is_assigned_only_to_first_folds(spark):
    df = create_local_dataframe(
        spark, [(key, int(key in "xy")) for key in "yabcdex"], "key string, label int"
    )
    assert values(
        splits.assign_stratified_folds(df, "key", 3).orderBy("key").select("fold")
    ) == [0, 0, 1, 1, 2, 0, 1]
    assert splits.assign_stratified_folds(df.limit(0), "key", 3).count() == 0


@pytest.mark.parametrize(
    ("n", "share"), [(0, 0.3), (1, 0.3), (10, 0.3), (10, 0.7), (11, 0.7), (20_001, 0.3)]
)
def test_exact_split_selects_first_rows_in_hash_order(spark, monkeypatch, n, share):
    monkeypatch.setattr(splits, "MAX_ROWS_TO_SORT", 2)
    df = spark.range(n, numPartitions=5)
    hash_ordered_keys = sorted(
        range(n), key=lambda key: hashlib.md5(f"9:{key}".encode()).hexdigest()
    )
    test_df = df.where(
        splits.exact_holdout_split(df, "id", share, seed=9) == splits.TEST
    )
    assert sorted(values(test_df)) == sorted(
        hash_ordered_keys[: math.ceil(Fraction(str(share)) * n)]
    )


def test_exact_split_rejects_duplicate_keys_above_sort_limit(spark, monkeypatch):
    monkeypatch.setattr(splits, "MAX_ROWS_TO_SORT", 2)
    with pytest.raises(ValueError, match="without repeats"):
        splits.exact_holdout_split(
            spark.range(5).selectExpr("1 AS id"), "id", 0.3, seed=9
        )


def test_stable_split_preserves_test_fraction_across_key_ranges(spark):
    test_count = F.count_if(
        splits.stable_hash_split("id", 0.3, seed=123) == splits.TEST
    )
    for _, count in values(
        spark.range(100_000).groupBy(F.expr("id div 10000")).agg(test_count)
    ):
        assert abs(count - 3000) <= 5 * math.sqrt(0.21 * 10_000)


def test_balanced_weights(spark):
    weighted_df = splits.add_balanced_weights(
        create_local_dataframe(spark, [(0,), (0,), (0,), (1,)], "label int")
    )
    assert values(weighted_df.select("weight")) == pytest.approx(
        [2 / 3, 2 / 3, 2 / 3, 2]
    )
    assert values(
        splits.add_balanced_weights(create_local_dataframe(spark, [(1,)], "label int"))
    ) == [(1, 0.5)]
    assert values(splits.add_balanced_weights(spark.range(0).toDF("label"))) == []
