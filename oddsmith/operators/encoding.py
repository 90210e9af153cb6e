"""One-hot encoding and standardization, with separate fit and transform steps.

Fitting is a single aggregation that returns one row per numeric column and per categorical level. Transforming
is a plain projection, so new data always gets the same feature layout.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from oddsmith.execution import collect_at_most, create_local_dataframe
from oddsmith.functions.columns import (
    as_category,
    column,
    sql_double,
    sql_identifier,
    sql_string,
)
from oddsmith.functions.vectors import name_at

# Every level becomes a feature, so reject high-cardinality columns such as IDs instead of expanding them.
MAX_FEATURES = 10_000


@dataclass(frozen=True)
class FeatureSpec:
    """The input columns to encode, in feature order.

    ``numeric`` columns are used as is. The others get one indicator per level, sorted lexicographically;
    ``drop_first`` columns omit the first level, which is implied by the remaining indicators.
    """

    numeric: Sequence[str] = ()
    drop_first: Sequence[str] = ()
    keep_all: Sequence[str] = ()

    def __post_init__(self):
        input_columns = [*self.numeric, *self.categorical]
        if not input_columns or len(set(input_columns)) < len(input_columns):
            raise ValueError(
                "A recipe needs at least one column, and may use each only once."
            )

    @property
    def categorical(self) -> list[str]:
        return [*self.drop_first, *self.keep_all]

    def statistics(self, df: DataFrame) -> DataFrame:
        """Compute counts per level and moments per numeric column. Supports streaming DataFrames.

        For a level, ``n`` is its number of occurrences. Nulls are grouped under the empty-string level without
        counting toward ``n``, because Spark aggregates much faster on non-nullable keys.
        """
        stack_rows = [(name, "''", _finite_or_null_sql(name)) for name in self.numeric]
        stack_rows += [
            (
                name,
                f"coalesce(string({sql_identifier(name)}), '')",
                f"nvl2({sql_identifier(name)}, 1D, NULL)",
            )
            for name in self.categorical
        ]
        stack_args = ", ".join(
            f"{sql_string(name)}, {level}, {value}" for name, level, value in stack_rows
        )
        return (
            df.selectExpr(
                f"stack({len(stack_rows)}, {stack_args}) AS (source, level, value)"
            )
            .groupBy("source", "level")
            .agg(
                F.count("*").alias("rows"),
                F.count("value").alias("n"),
                F.avg("value").alias("mean"),
                F.stddev_pop("value").alias("deviation"),
                F.min("value").alias("lowest"),
                F.max("value").alias("highest"),
            )
        )

    def fit(self, df: DataFrame) -> "Encoder":
        """Fit an encoder, computing the levels, means and standard deviations of ``df`` in a single pass."""
        return self.encoder(self.statistics(df))

    def encoder(self, stats_df: DataFrame) -> "Encoder":
        """Build an encoder from the output of ``statistics``."""
        stats_rows = collect_at_most(
            stats_df, MAX_FEATURES, "numeric columns and levels to encode"
        )
        stats_by_key = {(row.source, row.level): row for row in stats_rows}
        features = [
            _numeric_feature(name, stats_by_key.get((name, "")))
            for name in self.numeric
        ]
        levels = {}
        for name in self.categorical:
            level_stats = {
                level: row
                for (source, level), row in stats_by_key.items()
                if source == name
            }
            levels[name] = sorted(level for level, row in level_stats.items() if row.n)
            encoded_levels = (
                levels[name][1:] if name in self.drop_first else levels[name]
            )
            n = sum(row.rows for row in level_stats.values())
            features += [
                _indicator_feature(name, level, level_stats[level].n, n)
                for level in encoded_levels
            ]
        return Encoder(features, levels)


@dataclass(frozen=True)
class Feature:
    """A numeric column or a single categorical level, with the mean and standard deviation of its ``n`` values."""

    source: str
    level: str | None
    n: int
    mean: float | None
    deviation: float | None

    @property
    def name(self) -> str:
        return self.source if self.level is None else f"{self.source}_{self.level}"

    @property
    def scale(self) -> float:
        """The standardization divisor: the population standard deviation, or 1 for a constant feature."""
        return self.deviation or 1.0

    def sql(self, standardize: bool) -> str:
        """Return the feature as a SQL string, so a vector of any width can be built in one JVM call."""
        if self.level is None:
            raw = _finite_or_null_sql(self.source)
        else:
            raw = f"double(string({sql_identifier(self.source)}) <=> {sql_string(self.level)})"
        return (
            f"({raw} - {sql_double(self.mean)}) / {sql_double(self.scale)}"
            if standardize
            else raw
        )


def _finite_or_null_sql(name: str) -> str:
    value = f"double({sql_identifier(name)})"
    return f"if(abs({value}) < double('Infinity'), {value}, NULL)"


def _numeric_feature(name: str, stats: Row | None) -> Feature:
    if stats is None or stats.n == 0:
        return Feature(name, None, 0, None, None)
    if stats.lowest == stats.highest:
        return Feature(name, None, stats.n, stats.lowest, 0.0)
    return Feature(name, None, stats.n, stats.mean, stats.deviation)


def _indicator_feature(name: str, level: str, level_count: int, n: int) -> Feature:
    return Feature(
        name, level, n, level_count / n, math.sqrt(level_count * (n - level_count)) / n
    )


@dataclass(frozen=True)
class Encoder:
    """A fitted ``FeatureSpec``: the ordered features and all observed levels, including dropped ones."""

    features: list[Feature]
    levels: dict[str, list[str]]

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def column_names(self) -> list[str]:
        """Unique output column names. Spark is case-insensitive, so ``x_art`` after ``x_Art`` becomes ``x_art_2``."""
        used_names: dict[str, str] = {}
        for name in self.names:
            unique_name = next(
                variant
                for variant in _generate_suffixed_names(name)
                if variant.lower() not in used_names
            )
            used_names[unique_name.lower()] = unique_name
        return list(used_names.values())

    def raw(self) -> Column:
        """Return the unscaled feature vector."""
        return self._vector(standardize=False)

    def standardized(self) -> Column:
        """Return the standardized feature vector, preserving nulls."""
        return self._vector(standardize=True)

    def complete(self) -> Column:
        """Return true where all standardized features are non-null."""
        if not all(feature.n for feature in self.features):
            return F.lit(False)
        conditions = [
            f"{_finite_or_null_sql(feature.source)} IS NOT NULL"
            for feature in self.features
            if feature.level is None
        ]
        return F.expr(" AND ".join(conditions) or "true")

    def unseen(self, source: str) -> Column:
        """Return true where a categorical column contains a level not seen during fitting."""
        return column(source).isNotNull() & ~as_category(source).isin(
            self.levels[source]
        )

    def active_indicator(self, source: str) -> Column:
        """Return the name of the column's indicator that is set to 1, or null if all are 0."""
        encoded_levels = [
            feature.level for feature in self.features if feature.source == source
        ]
        return F.when(
            as_category(source).isin(encoded_levels),
            F.concat(F.lit(f"{source}_"), as_category(source)),
        )

    def as_columns(self, df: DataFrame, standardize: bool = True) -> DataFrame:
        """Replace the encoder's input columns with one named column per feature."""
        input_columns = {*self.levels, *(feature.source for feature in self.features)}
        encoded = [
            F.expr(feature.sql(standardize)).alias(name)
            for feature, name in zip(self.features, self.column_names)
        ]
        return df.select(
            *(column(name) for name in df.columns if name not in input_columns),
            *encoded,
        )

    def as_long(self, df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        """Return one row per input row and feature, with ``feature``, ``raw_value`` and standardized ``value``."""
        pairs = F.arrays_zip(
            self.raw().alias("raw_value"), self.standardized().alias("value")
        )
        exploded_df = df.select(
            *id_columns, F.posexplode(pairs).alias("position", "pair")
        )
        return exploded_df.select(
            *id_columns, name_at("position", self.names).alias("feature"), "pair.*"
        )

    def unpivot(self, df: DataFrame) -> DataFrame:
        """Unpivot the feature columns produced by ``as_columns`` into rows of ``feature`` and ``value``."""
        feature_columns = self.column_names
        id_columns = [
            column(name) for name in df.columns if name not in feature_columns
        ]
        exploded_df = df.select(
            *id_columns,
            F.posexplode(F.array(*map(column, feature_columns))).alias(
                "position", "value"
            ),
        )
        return exploded_df.select(
            *id_columns, name_at("position", self.names).alias("feature"), "value"
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of the features and their statistics, numbered from 1."""
        return create_local_dataframe(
            spark,
            [
                (f.name, feature_no, f.n, f.mean, f.deviation)
                for feature_no, f in enumerate(self.features, 1)
            ],
            "feature string, feature_no int, n bigint, mean double, deviation double",
        )

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, data: dict) -> "Encoder":
        return cls([Feature(**feature) for feature in data["features"]], data["levels"])

    def _vector(self, standardize: bool) -> Column:
        return F.expr(
            f"cast(array({', '.join(f.sql(standardize) for f in self.features)}) AS array<double>)"
        )


def _generate_suffixed_names(name: str) -> Iterator[str]:
    yield name
    yield from (f"{name}_{suffix}" for suffix in count(2))


def one_hot_encode(
    df: DataFrame, columns: Sequence[str], drop_first: bool = True
) -> DataFrame:
    """Replace each column with 0.0/1.0 indicators named ``<column>_<level>``. Nulls are encoded as all zeros."""
    spec = (
        FeatureSpec(drop_first=columns) if drop_first else FeatureSpec(keep_all=columns)
    )
    return spec.fit(df).as_columns(df, standardize=False)


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale columns to zero mean and unit population variance. Nulls are preserved; constant columns become 0."""
    return FeatureSpec(numeric=columns).fit(df).as_columns(df)
