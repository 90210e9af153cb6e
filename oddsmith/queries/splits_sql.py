"""DuckDB SQL equivalents of the queries in ``queries.splits``."""

from oddsmith.queries.features_sql import LABEL, WITH_FEATURES

WITH_SPLITS = f"""{WITH_FEATURES},
sides AS (
    SELECT row_id, label,
        CASE WHEN place <= (3 * n + 9) // 10 THEN 'test' ELSE 'train' END AS main_split,
        CASE WHEN place > n - 3 * n // 10 THEN 'train' ELSE 'test' END AS screen_split
    FROM (
        SELECT *, row_number() OVER (ORDER BY md5('123:' || row_id), row_id) AS place, count(*) OVER () AS n
        FROM model_rows
    )
),
folds AS (
    SELECT row_id, label,
        (ntile(15) OVER (PARTITION BY label ORDER BY row_id) - 1)::INT AS fold_15,
        CASE WHEN main_split = 'train'
            THEN (ntile(5) OVER (PARTITION BY label, main_split ORDER BY row_id) - 1)::INT
        END AS fold_5
    FROM sides
)"""

HOLDOUT_SPLITS = f"{WITH_SPLITS} SELECT * FROM sides"

STRATIFIED_FOLDS = f"{WITH_SPLITS} SELECT * FROM folds"

BALANCED_WEIGHTS = f"""{WITH_SPLITS}
SELECT row_id, label, count(*) OVER () / (2 * count(*) OVER (PARTITION BY label)) AS weight
FROM sides WHERE screen_split = 'train'"""

# The hash threshold is the test fraction, 0.3, which is 0.4ccc... in hexadecimal.
HASH_SPLITS = f"""
SELECT row_id, {LABEL} AS label,
    CASE WHEN md5('123:' || row_id) < rpad('4', 32, 'c') THEN 'test' ELSE 'train' END AS split
FROM campaigns WHERE label IS NOT NULL"""
