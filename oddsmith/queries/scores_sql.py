"""DuckDB SQL equivalents of the queries in ``queries.scores``."""

from oddsmith.queries.evaluation_sql import FOLD_SUMMARIES, leaderboard_sql

RUN_SUMMARIES = f"""
SELECT study_id, feature, run_no, count(*)::INT AS folds, {FOLD_SUMMARIES}
FROM (SELECT DISTINCT ON (study_id, feature, run_no, fold) * FROM fold_scores)
GROUP BY study_id, feature, run_no"""

LATEST_SCORES = f"""
SELECT * EXCLUDE (folds) FROM ({RUN_SUMMARIES}) WHERE folds = 15
QUALIFY run_no = max(run_no) OVER (PARTITION BY study_id, feature)"""

STUDY_LEADERBOARDS = f"""
WITH latest AS ({LATEST_SCORES})
SELECT study_id, metric, feature, mean, error, rank FROM ({leaderboard_sql("latest", "feature", "study_id, metric")})"""
