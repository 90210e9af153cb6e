"""Aggregate per-fold metrics into summaries and rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.execution import materialize
from oddsmith.functions.metrics import (
    LOWER_IS_BETTER,
    SCREENING_METRICS,
    metric_columns,
)
from oddsmith.functions.numbers import clip_error, finite_or_null
from oddsmith.operators.ordering import add_row_numbers

# Round scores to this many decimals before ranking, so floating-point summation order cannot break ties.
RANKING_DECIMALS = 9
# Maximum number of candidates per leaderboard to sort in a single task.
MAX_ENTRANTS_PER_TASK = 1_000_000

SUMMARY_COLUMNS = tuple(
    f"test_{name}{suffix}" for name in SCREENING_METRICS for suffix in ("", "_std")
)


def summarize_folds(
    fold_metrics: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str] = SCREENING_METRICS,
) -> DataFrame:
    """Aggregate per-fold rows into ``folds``, ``test_<metric>`` and ``test_<metric>_std``.

    The metric columns hold the unweighted mean and twice the population standard deviation. Both are null if
    any fold is undefined, since skipping it would overstate model performance. Supports streaming DataFrames.
    """
    finite_metrics = fold_metrics.select(
        *keys, *(finite_or_null(name).alias(name) for name in metrics)
    )
    agg_exprs = [
        F.expr(f"if(count({name}) = count(*), {summary}, NULL) AS test_{name}{suffix}")
        for name in metrics
        for suffix, summary in (
            ("", f"avg({name})"),
            ("_std", f"2 * stddev_pop({name})"),
        )
    ]
    return finite_metrics.groupBy(*keys).agg(
        F.count("*").cast("int").alias("folds"), *agg_exprs
    )


def summarize_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the screening metrics from confusion counts per key and fold, then apply ``summarize_folds``."""
    return summarize_folds(
        counts.select(*keys, *metric_columns(*SCREENING_METRICS)), keys
    )


def rank(
    score: str | Column, tiebreakers: Sequence[str], group_cols: Sequence[str] = ()
) -> Column:
    """Return the 1-based rank by descending score, nulls last. Intended for small groups such as a feature list."""
    score_desc = F.round(score, RANKING_DECIMALS).desc_nulls_last()
    return F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(score_desc, *tiebreakers)
    )


def build_leaderboard(
    summary: DataFrame, candidate_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Rank each group's candidates on every screening metric, returning ``mean``, ``error`` and ``rank``.

    ``summary`` must have the columns from ``summarize_folds``; extra columns are preserved. For metrics bounded
    by [0, 1], the error is clipped to stay in range. Null means rank last, and ties are broken by ``candidate_col``.
    """
    return _unpivot_metrics(summary).withColumn(
        "rank", rank(_ranking_score(), [candidate_col], [*group_cols, "metric"])
    )


def build_large_leaderboard(
    summary: DataFrame, candidate_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Like ``build_leaderboard``, for summaries that grow with the data, where a group may not fit in one task."""
    summary = materialize(summary)
    if (
        summary.groupBy(*group_cols)
        .count()
        .where(F.col("count") > MAX_ENTRANTS_PER_TASK)
        .isEmpty()
    ):
        return build_leaderboard(summary, candidate_col, group_cols)
    sort_key = F.coalesce(
        -F.round(_ranking_score(), RANKING_DECIMALS), F.lit(float("inf"))
    )
    entries = _unpivot_metrics(summary).withColumn("_shortfall", sort_key)
    ranked_df = add_row_numbers(
        entries, ["_shortfall", candidate_col], [*group_cols, "metric"], "rank"
    )
    return ranked_df.drop("_shortfall").withColumn("rank", F.col("rank").cast("int"))


def _unpivot_metrics(summary: DataFrame) -> DataFrame:
    def build_entry(name: str) -> Column:
        mean = F.col(f"test_{name}")
        spread = F.col(f"test_{name}_std")
        error = spread if name in LOWER_IS_BETTER else clip_error(spread, mean)
        return F.struct(
            F.lit(name).alias("metric"), mean.alias("mean"), error.alias("error")
        )

    return summary.select(
        "*", F.inline(F.array(*map(build_entry, SCREENING_METRICS)))
    ).drop(*SUMMARY_COLUMNS)


def _ranking_score() -> Column:
    return F.when(F.col("metric").isin(*LOWER_IS_BETTER), -F.col("mean")).otherwise(
        F.col("mean")
    )
