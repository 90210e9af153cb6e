"""Batch scoring with linear models stored as a table of terms."""

import json
import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from oddsmith.execution import collect_at_most, create_local_dataframe
from oddsmith.functions.columns import as_category, column
from oddsmith.functions.metrics import EPSILON
from oddsmith.operators.encoding import FeatureSpec

INTERCEPT = "intercept"
MAX_TERMS = 200_000

_TERM_TYPE = "struct<center: double, spread: double, weight: double>"
_MODELS_TYPE = f"array<struct<model_id: string, numeric: array<{_TERM_TYPE}>, indicators: map<string, double>, constant: double>>"


class SavedModels:
    """Linear models loaded from rows of ``model_id``, ``term``, ``center``, ``spread`` and ``weight``.

    A model's score is the sum of weight * (value - center) / spread over its terms, with a spread of 0
    treated as 1. A term refers to a numeric column in the feature spec, an indicator ``<column>_<level>``, or
    the intercept, whose value is 1. Any other term has the value 0.

    Up to ``MAX_TERMS`` terms are embedded in the query plan as a literal, so scoring is just a projection.
    """

    def __init__(self, terms_df: DataFrame, feature_spec: FeatureSpec):
        self.recipe = feature_spec
        terms_by_model = defaultdict(dict)
        for term in collect_at_most(terms_df, MAX_TERMS, "model terms"):
            terms_by_model[term.model_id][term.term] = term
        self._id_type = terms_df.schema["model_id"].dataType
        self._models = json.dumps(
            [self._describe(*model) for model in terms_by_model.items()]
        )
        self.model_ids = create_local_dataframe(
            terms_df.sparkSession,
            zip(terms_by_model),
            f"model_id {self._id_type.simpleString()}",
        )

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return one scored row per model and input row, retaining ``keep_cols``.

        ``prediction`` is 1 for a strictly positive ``score``. Both are null if a term's value is null.
        """
        model = F.col("_model")

        def build_numeric_term(index: int, col_name: str) -> Column:
            term = model["numeric"][index]
            value = column(col_name).cast("double")
            return F.when(term.isNull(), 0.0).otherwise(
                term["weight"] * (value - term["center"]) / term["spread"]
            )

        def build_indicator_term(col_name: str) -> Column:
            return F.coalesce(
                model["indicators"][
                    F.concat(F.lit(f"{col_name}_"), as_category(col_name))
                ],
                F.lit(0.0),
            )

        contributions = [
            build_numeric_term(index, col_name)
            for index, col_name in enumerate(self.recipe.numeric)
        ]
        contributions += [
            *map(build_indicator_term, self.recipe.categorical),
            model["constant"],
        ]
        # The sign determines the prediction, so terms that cancel must give exactly 0 in any summation order.
        is_near_zero = F.abs(sum(contributions)) < 4 * EPSILON * F.greatest(
            *map(F.abs, contributions)
        )
        score = F.when(is_near_zero, 0.0).otherwise(sum(contributions))
        return (
            df.withColumn(
                "_model", F.explode(F.from_json(F.lit(self._models), _MODELS_TYPE))
            )
            .select(
                model["model_id"].cast(self._id_type).alias("model_id"),
                *keep_cols,
                score.alias("score"),
            )
            .withColumn("prediction", (F.col("score") > 0).cast("int"))
        )

    def _describe(self, model_id: object, terms: dict[str, Row]) -> dict:
        """Convert a model to a dict of its numeric terms, indicator coefficients and constant offset."""
        term_params = {
            name: term.asDict() | {"spread": term.spread or 1.0}
            for name, term in terms.items()
        }
        numeric_terms = [term_params.pop(name, None) for name in self.recipe.numeric]
        indicators = {
            name: term["weight"] / term["spread"] for name, term in term_params.items()
        }
        constant = math.fsum(
            indicators[name] * ((name == INTERCEPT) - term["center"])
            for name, term in term_params.items()
        )
        return {
            "model_id": str(model_id),
            "numeric": numeric_terms,
            "indicators": indicators,
            "constant": constant,
        }
