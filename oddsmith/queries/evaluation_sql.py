"""DuckDB SQL equivalents of the queries in ``queries.evaluation``."""

from oddsmith.functions.metrics import SCREENING_METRICS
from oddsmith.queries.features_sql import LABEL, PARENT_CATEGORY

CONFUSION_COUNTS = """
    count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp"""


def with_metrics(counts_query: str) -> str:
    """Build SQL that adds all metric columns to a query returning confusion counts."""
    return f"""
    SELECT *, tn + fp + fn + tp AS n,
        (tn + tp) / nullif(n, 0) AS accuracy,
        tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
        tp / nullif(tp + fp, 0) AS ppv, tn / nullif(tn + fn, 0) AS npv,
        list_avg([sensitivity, specificity]) AS balanced_accuracy,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
        2 * 52 * ln(2) * (fp + fn) / nullif(n, 0) + 2 * ln(nullif(n, 0)) AS bic
    FROM ({counts_query})"""


def _fold_summary_sql(metric: str) -> str:
    finite_metric = f"CASE WHEN isfinite({metric}) THEN {metric} END"
    return f"""
    CASE WHEN count({finite_metric}) = count(*) THEN avg({finite_metric}) END AS test_{metric},
    CASE WHEN count({finite_metric}) = count(*) THEN 2 * stddev_pop({finite_metric}) END AS test_{metric}_std"""


FOLD_SUMMARIES = ",".join(map(_fold_summary_sql, SCREENING_METRICS))


def leaderboard_sql(
    summary_table: str, tiebreaker: str, partition_by: str = "metric"
) -> str:
    """Build SQL that unpivots ``summary_table`` by metric, adding mean, error and rank within ``partition_by``."""
    unpivoted_sql = " UNION ALL ".join(
        f"SELECT *, '{name}' AS metric, test_{name} AS mean, test_{name}_std AS spread FROM {summary_table}"
        for name in SCREENING_METRICS
    )
    return f"""
    SELECT *, CASE WHEN metric = 'bic' THEN spread ELSE least(spread, mean, 1 - mean) END AS error,
        row_number() OVER (
            PARTITION BY {partition_by} ORDER BY round(if(metric = 'bic', mean, -mean), 9) NULLS LAST, {tiebreaker}
        )::INT AS rank
    FROM ({unpivoted_sql})"""


_WITH_VALID_PREDICTIONS = f"""
WITH judged AS (SELECT * FROM predictions WHERE label IN (0, 1) AND prediction IN (0, 1)),
by_model AS ({with_metrics(f"SELECT model_name, {CONFUSION_COUNTS} FROM judged GROUP BY ALL")}),
by_fold AS ({with_metrics(f"SELECT model_name, fold, {CONFUSION_COUNTS} FROM judged GROUP BY ALL")})"""

CONFUSION_MATRICES = f"""{_WITH_VALID_PREDICTIONS}
SELECT *, coalesce(n / nullif(sum(n) OVER (PARTITION BY model_name, label), 0), 0) AS share
FROM (
    SELECT model_name, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction, unnest([tn, fp, fn, tp]) AS n
    FROM by_model
)"""

METRICS_BY_FOLD = f"""{_WITH_VALID_PREDICTIONS}
SELECT model_name, fold, tn, fp, fn, tp, n, accuracy,
    (percent + (2 * rest > n OR (2 * rest = n AND percent % 2 = 1))::INT) / 100 AS accuracy_2,
    sensitivity, specificity, ppv, npv, balanced_accuracy, f1, bic
FROM (SELECT *, 100 * (tn + tp) // n AS percent, 100 * (tn + tp) % n AS rest FROM by_fold)"""


def _log_loss_sql(probability: str) -> str:
    return f"-ln(least(greatest(if(label = 1, {probability}, 1 - {probability}), pow(2, -52)), 1 - pow(2, -52)))"


LOG_LOSSES = f"""{_WITH_VALID_PREDICTIONS}
SELECT model_name, count(*) AS n, avg({_log_loss_sql("prediction")}) AS hard_log_loss,
    2 * hard_log_loss + 2 * ln(n) AS bic,
    count(*) FILTER (probability BETWEEN 0 AND 1) AS n_soft,
    avg({_log_loss_sql("probability")}) FILTER (probability BETWEEN 0 AND 1) AS soft_log_loss
FROM judged GROUP BY model_name"""

CLASSIFICATION_REPORTS = f"""{_WITH_VALID_PREDICTIONS},
classes AS (
    SELECT model_name, class::VARCHAR AS entry,
        coalesce(avg((label = class)::INT) FILTER (prediction = class), 0) AS "precision",
        coalesce(avg((prediction = class)::INT) FILTER (label = class), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        count(*) FILTER (label = class) AS support
    FROM judged JOIN (VALUES (0), (1)) AS both_classes(class) ON class IN (label, prediction)
    GROUP BY model_name, class
)
SELECT * FROM classes
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, accuracy, n FROM by_model
UNION ALL SELECT model_name, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL SELECT model_name, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY model_name"""

SCORER_VALUES = f"""{_WITH_VALID_PREDICTIONS}
SELECT model_name, unnest(['balanced_accuracy', 'f1', 'npv', 'bic_20', 'informedness']) AS scorer,
    unnest([balanced_accuracy, f1, npv, bic + 18 * ln(n), sensitivity + specificity - 1]) AS value
FROM by_model"""

METRICS_BY_CATEGORY = f"""{_WITH_VALID_PREDICTIONS},
placed AS (
    SELECT judged.*, campaigns.row_id IS NOT NULL AS "matched", {PARENT_CATEGORY} AS category
    FROM judged LEFT JOIN campaigns ON judged.row_id = campaigns.row_id
)
SELECT model_name, "matched", category, tn, fp, fn, tp, accuracy, balanced_accuracy
FROM ({with_metrics(f'SELECT model_name, "matched", category, {CONFUSION_COUNTS} FROM placed GROUP BY ALL')})"""

MODEL_LEADERBOARDS = f"""{_WITH_VALID_PREDICTIONS},
summary AS (
    SELECT model_name, count(*)::INT AS folds, {FOLD_SUMMARIES} FROM by_fold WHERE fold IS NOT NULL GROUP BY model_name
)
SELECT metric, model_name, folds, mean, error, rank FROM ({leaderboard_sql("summary", "model_name")})"""

PREDICTIONS_WITH_OUTCOMES = f"""
SELECT p.row_id, prediction_id, model_name, prediction, p.label AS logged_label, c.label,
    c.row_id IS NOT NULL AS "matched", p.label = c.label AS agrees
FROM predictions p LEFT JOIN (SELECT row_id, {LABEL} AS label FROM campaigns) c ON p.row_id = c.row_id"""
