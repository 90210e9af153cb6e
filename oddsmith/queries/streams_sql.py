"""DuckDB SQL equivalents of the ``queries.streams`` results after all available data is processed."""

from oddsmith.queries.evaluation_sql import CONFUSION_COUNTS, with_metrics
from oddsmith.queries.models_sql import WITH_SAVED_SCORES

DAILY_METRICS = f"""
WITH counts AS (
    SELECT model_name, scored_at::DATE AS "day", {CONFUSION_COUNTS}
    FROM predictions WHERE label IN (0, 1) AND prediction IN (0, 1) GROUP BY ALL
)
SELECT model_name, "day", tn, fp, fn, tp, accuracy, sensitivity, specificity, f1
FROM ({with_metrics("SELECT * FROM counts")})"""

LATEST_CAMPAIGN_SCORES = f"""{WITH_SAVED_SCORES}
SELECT model_id, campaign_id, row_id, exported_at, state, score, prediction FROM scored JOIN later USING (row_id)
QUALIFY row_number() OVER (PARTITION BY model_id, campaign_id ORDER BY exported_at DESC, row_id DESC) = 1"""
