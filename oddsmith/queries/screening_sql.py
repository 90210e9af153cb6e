"""DuckDB SQL equivalents of the centered classifier queries in ``queries.screening``."""

from oddsmith.queries.evaluation_sql import (
    CONFUSION_COUNTS,
    FOLD_SUMMARIES,
    leaderboard_sql,
    with_metrics,
)
from oddsmith.queries.features_sql import (
    MEAN_PLEDGE,
    WITH_CLEANED,
    WITH_FEATURES,
    feature_value_sql,
)
from oddsmith.queries.neighborhoods_sql import WITH_VECTORS
from oddsmith.queries.splits_sql import WITH_SPLITS


def _fold_metrics_sql(keys: str) -> str:
    """Build the ``held_out`` CTE of metrics per key and fold from ``points`` (keys, fold, label and value)."""
    return f"""
training AS (
    SELECT {keys}, fold,
        sum(count(*)) OVER rest AS n, sum(sum(label)) OVER rest AS sum_y,
        sum(fsum(value)) OVER rest AS sum_x, sum(fsum(value * label)) OVER rest AS sum_xy,
        min(min(value)) OVER rest < max(max(value)) OVER rest AS varies
    FROM points GROUP BY {keys}, fold
    WINDOW rest AS (PARTITION BY {keys} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
),
predicted AS (
    SELECT {keys}, fold, label,
        coalesce(varies AND sum_y < n AND (n * value - sum_x) * (n * sum_xy - sum_x * sum_y) > 0, false)::INT
            AS prediction
    FROM points JOIN training USING ({keys}, fold)
),
held_out AS ({with_metrics(f"SELECT {keys}, fold, {CONFUSION_COUNTS} FROM predicted GROUP BY ALL")})"""


def _balanced_accuracy_rank_sql(tiebreaker: str, partition_clause: str = "") -> str:
    return f"""avg(balanced_accuracy) AS mean, 2 * stddev_pop(balanced_accuracy) AS spread,
    row_number() OVER ({partition_clause} ORDER BY round(avg(balanced_accuracy), 9) DESC NULLS LAST, {tiebreaker})::INT AS rank"""


_WITH_SCORES = f"""{WITH_SPLITS},
points AS (SELECT feature, fold_15 AS fold, label, raw_value AS value FROM raw_values JOIN folds USING (row_id, label)),
{_fold_metrics_sql("feature")},
scores AS (SELECT feature, {FOLD_SUMMARIES} FROM held_out GROUP BY feature)"""

CENTERED_SCORES = f"{_WITH_SCORES} SELECT * FROM scores"

CENTERED_SCORES_BY_RUN = f"""{_WITH_SCORES}
SELECT feature, if(feature_no <= 6, 1, 2) AS written_by, scores.* EXCLUDE (feature)
FROM scores JOIN feature_list USING (feature)"""

FEATURE_LEADERBOARDS = f"{_WITH_SCORES} SELECT metric, feature, mean, error, rank FROM ({leaderboard_sql('scores', 'feature')})"

CENTERED_HOLDOUT = f"""{WITH_SPLITS},
points AS (
    SELECT feature, screen_split AS fold, label, raw_value AS value FROM raw_values JOIN sides USING (row_id, label)
),
{_fold_metrics_sql("feature")}
SELECT feature, tn, fp, fn, tp, accuracy,
    tn / greatest(tn + fp, 1) AS tn_share, fp / greatest(tn + fp, 1) AS fp_share,
    fn / greatest(fn + tp, 1) AS fn_share, tp / greatest(fn + tp, 1) AS tp_share
FROM held_out WHERE fold = 'test'"""

ALL_COLUMN_RANKS = f"""{WITH_CLEANED},
folded AS (
    SELECT *, ntile(15) OVER (PARTITION BY label ORDER BY row_id) AS fold,
        length(name) AS name_char_len, length(blurb) AS blurb_char_len, {MEAN_PLEDGE} AS pledge_per_backer
    FROM cleaned
),
indicators AS (
    SELECT 'category_' || category AS feature FROM cleaned WHERE category > (SELECT min(category) FROM cleaned)
    UNION SELECT 'country_' || country FROM cleaned WHERE country > (SELECT min(country) FROM cleaned)
),
all_values AS (
    SELECT feature, fold, label, value::DOUBLE AS value FROM folded UNPIVOT INCLUDE NULLS (value FOR feature IN (
        goal, launched_month, launch_duration, created_duration, name_word_len, blurb_word_len, staff_pick,
        backers_count, usd_pledged, name_char_len, blurb_char_len, pledge_per_backer
    ))
    UNION ALL
    SELECT feature, fold, label, coalesce(feature IN ('category_' || category, 'country_' || country), false)::INT
    FROM folded, indicators
),
points AS (SELECT * FROM all_values WHERE isfinite(value)),
{_fold_metrics_sql("feature")}
SELECT feature, coalesce(sum(n), 0)::BIGINT AS n, {_balanced_accuracy_rank_sql("feature")}
FROM (SELECT DISTINCT feature FROM all_values) LEFT JOIN held_out USING (feature) GROUP BY feature"""

RANKS_BY_CATEGORY = f"""{WITH_FEATURES},
folded AS (
    SELECT *, ntile(15) OVER (PARTITION BY category, label ORDER BY row_id) AS fold
    FROM cleaned SEMI JOIN model_rows USING (row_id) WHERE category IS NOT NULL
    QUALIFY least(sum(label) OVER (PARTITION BY category), sum(1 - label) OVER (PARTITION BY category)) >= 15
),
points AS (
    SELECT category, feature, fold, label, {feature_value_sql("feature")} AS value
    FROM folded, (SELECT feature FROM feature_list WHERE feature_no <= 6 UNION SELECT 'staff_pick_1')
),
{_fold_metrics_sql("category, feature")}
SELECT category, feature, sum(n)::BIGINT AS n, {_balanced_accuracy_rank_sql("feature", "PARTITION BY category")}
FROM held_out GROUP BY category, feature"""

DIMENSION_RANKS = f"""{WITH_VECTORS},
outcomes AS (
    SELECT vec_id, embedding, target, (label = target)::INT AS outcome
    FROM vectors, (SELECT DISTINCT label AS target FROM vectors) WHERE outcome IS NOT NULL
),
points AS (
    SELECT target, unnest(range(1, 65))::INT AS dimension, fold, outcome AS label, unnest(embedding) AS value
    FROM (SELECT *, ntile(15) OVER (PARTITION BY target, outcome ORDER BY vec_id) AS fold FROM outcomes)
),
{_fold_metrics_sql("target, dimension")}
SELECT target, dimension, {_balanced_accuracy_rank_sql("dimension", "PARTITION BY target")}
FROM held_out GROUP BY target, dimension"""
