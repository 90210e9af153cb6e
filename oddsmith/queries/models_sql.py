"""DuckDB SQL equivalents of the saved model queries in ``queries.models``."""

from oddsmith.queries.evaluation_sql import CONFUSION_COUNTS, with_metrics
from oddsmith.queries.features_sql import derived_attributes_sql, feature_value_sql

WITH_SAVED_SCORES = f"""
WITH later AS ({derived_attributes_sql("(SELECT DISTINCT ON (row_id) * FROM new_campaigns)")}),
parts AS (
    SELECT model_id, row_id,
        weight * (if(term = 'intercept', 1, {feature_value_sql("term")}) - center) / if(spread = 0, 1, spread) AS part
    FROM later, (SELECT DISTINCT * FROM model_terms)
),
scored AS (
    SELECT model_id, row_id, CASE WHEN count(part) = count(*) THEN sum(part) END AS score,
        (score > 0)::INT AS prediction
    FROM parts GROUP BY model_id, row_id
)"""

SAVED_MODEL_SCORES = f"{WITH_SAVED_SCORES} SELECT * FROM scored"

SAVED_MODEL_METRICS = f"""{WITH_SAVED_SCORES},
finished AS (SELECT * FROM scored JOIN later USING (row_id) WHERE label IS NOT NULL),
counts AS (
    SELECT model_id, count(label) - count(prediction) AS unscored, {CONFUSION_COUNTS}
    FROM (SELECT DISTINCT model_id FROM model_terms) LEFT JOIN finished USING (model_id) GROUP BY model_id
)
SELECT model_id, unscored, tn, fp, fn, tp, accuracy, balanced_accuracy, f1, bic
FROM ({with_metrics("SELECT * FROM counts")})"""
