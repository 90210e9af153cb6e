"""DuckDB SQL equivalents of the queries in ``queries.features``."""

from oddsmith.sources.tables import CAMPAIGN_COLUMNS


def _word_count_sql(column: str) -> str:
    return rf"len(regexp_extract_all({column}, '[^\s\pZ\x0b\x1c-\x1f\x{{85}}]+'))::INT"


def _timestamp_sql(seconds: str) -> str:
    return f"CASE WHEN {seconds} BETWEEN -62135596800 AND 253402300799 THEN make_timestamp({seconds} * 1000000) END"


def _days_to_deadline_sql(start_column: str) -> str:
    return f"floor((deadline::HUGEINT - {start_column}) / 86400)::BIGINT"


_NUMERIC_COLUMNS = [
    "goal",
    "launched_month",
    "launch_duration",
    "created_duration",
    "name_word_len",
    "blurb_word_len",
]

LABEL = "CASE state WHEN 'successful' THEN 1 WHEN 'failed' THEN 0 END"

PARENT_CATEGORY = """
    CASE WHEN json_valid(category) THEN
        CASE WHEN json_type(category, '$.slug') = 'VARCHAR' THEN split_part(category ->> '$.slug', '/', 1) END
    END"""

# Cast the quotient to DECIMAL via its shortest string representation so that rounding ties are exact.
MEAN_PLEDGE = """
    CASE WHEN backers_count != 0 AND isfinite(usd_pledged) THEN (
        SELECT (cents + CASE WHEN rest > 0.5 OR (rest = 0.5 AND cents % 2 != 0) THEN 1 ELSE 0 END)::DOUBLE / 100
        FROM (
            SELECT try_cast((usd_pledged / backers_count)::VARCHAR AS DECIMAL(36, 22)) * 100 AS exact,
                floor(exact) AS cents, exact - cents AS rest
        )
    ) END"""


def derived_attributes_sql(relation: str) -> str:
    """Build SQL that adds the label and derived attributes to ``relation``, replacing columns of the same name."""
    return f"""
    SELECT * EXCLUDE (goal, category, staff_pick),
        {LABEL} AS label,
        CASE WHEN isfinite(goal) THEN goal END AS goal,
        month({_timestamp_sql("launched_at")})::INT AS launched_month,
        {_days_to_deadline_sql("launched_at")} AS launch_duration,
        {_days_to_deadline_sql("created_at")} AS created_duration,
        {_word_count_sql("name")} AS name_word_len,
        coalesce({_word_count_sql("blurb")}, 0) AS blurb_word_len,
        {PARENT_CATEGORY} AS category,
        staff_pick::INT AS staff_pick
    FROM {relation}"""


def feature_value_sql(name_expr: str) -> str:
    """Build SQL for a derived row's unscaled value of the feature named by the SQL expression ``name_expr``."""
    numeric_cases = " ".join(
        f"WHEN '{column}' THEN {column}" for column in _NUMERIC_COLUMNS
    )
    matches_indicator = (
        f"{name_expr} IN ('category_' || category, 'staff_pick_' || staff_pick)"
    )
    return f"(CASE {name_expr} {numeric_cases} ELSE coalesce({matches_indicator}, false)::INT END)::DOUBLE"


ATTRIBUTES = f"{', '.join(_NUMERIC_COLUMNS)}, category, country, staff_pick"

WITH_CLEANED = f"WITH cleaned AS ({derived_attributes_sql('campaigns')} WHERE state IN ('successful', 'failed'))"

WITH_FEATURES = f"""{WITH_CLEANED},
feature_list AS (
    SELECT feature, row_number() OVER (ORDER BY part, feature)::INT AS feature_no
    FROM (
        SELECT unnest({_NUMERIC_COLUMNS}) AS feature, unnest(range(6)) AS part
        UNION SELECT 'category_' || category, 6 FROM cleaned WHERE category > (SELECT min(category) FROM cleaned)
        UNION SELECT 'staff_pick_' || staff_pick, 7 FROM cleaned WHERE staff_pick IS NOT NULL
    )
),
raw_values AS (
    SELECT row_id, label, feature, feature_no, {feature_value_sql("feature")} AS raw_value FROM cleaned, feature_list
),
scaler AS (
    SELECT feature, feature_no, count(raw_value) AS n, avg(raw_value) AS mean, stddev_pop(raw_value) AS deviation
    FROM raw_values GROUP BY ALL
),
scaled AS (
    SELECT *, (raw_value - mean) / coalesce(nullif(deviation, 0), 1) AS value
    FROM raw_values JOIN scaler USING (feature, feature_no)
),
model_rows AS (SELECT row_id, label FROM raw_values GROUP BY ALL HAVING count(raw_value) = count(*))"""

CLEAN_CAMPAIGNS = f"{WITH_CLEANED} SELECT row_id, label, {ATTRIBUTES} FROM cleaned"

CAMPAIGN_DATES = f"""
SELECT row_id,
    {_timestamp_sql("created_at")} AS created_time,
    {_timestamp_sql("launched_at")} AS launched_time,
    {_timestamp_sql("deadline")} AS deadline_time,
    month(launched_time)::INT AS launched_month,
    {_days_to_deadline_sql("launched_at")} AS launch_duration,
    {_days_to_deadline_sql("created_at")} AS created_duration
FROM campaigns"""

TEXT_LENGTHS = f"""
SELECT row_id, length(name)::INT AS name_char_len, length(blurb)::INT AS blurb_char_len,
    {_word_count_sql("name")} AS name_word_len, {_word_count_sql("blurb")} AS blurb_word_len
FROM campaigns"""

PARENT_CATEGORIES = f"SELECT row_id, {PARENT_CATEGORY} AS category FROM campaigns"

PLEDGE_PER_BACKER = f"SELECT row_id, {MEAN_PLEDGE} AS pledge_per_backer FROM campaigns"

NULL_AUDIT = f"""{WITH_CLEANED},
counted AS (
    SELECT count(*) AS n_rows, count(*) - count(COLUMNS(*))
    FROM (
        SELECT * EXCLUDE (blurb) REPLACE (blurb AS blurb_word_len, nullif(usd_pledged, 'NaN') AS usd_pledged)
        FROM (SELECT {ATTRIBUTES}, backers_count, usd_pledged, blurb FROM cleaned)
    )
)
SELECT column_name, n_rows, missing, missing / nullif(n_rows, 0) AS missing_share
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE missing)"""

APPENDED_EXPORTS = " UNION ALL ".join(
    f"SELECT '{table}' AS source, row_id, {', '.join(CAMPAIGN_COLUMNS)} FROM {table}"
    for table in ("campaigns", "new_campaigns")
)

ONE_HOT_DROP_FIRST = f"""{WITH_CLEANED},
named AS (
    SELECT row_id,
        'category_' || nullif(category, min(category) OVER ()) AS category_column,
        'country_' || nullif(country, min(country) OVER ()) AS country_column
    FROM cleaned
),
names AS (SELECT category_column AS name FROM named UNION SELECT country_column FROM named)
SELECT row_id,
    list(coalesce(name IN (category_column, country_column), false)::DOUBLE ORDER BY name) AS indicators,
    category_column, country_column
FROM named, names WHERE name IS NOT NULL GROUP BY ALL"""

STAFF_PICK_INDICATORS = f"""{WITH_CLEANED}
SELECT row_id, coalesce(1 - staff_pick, 0)::DOUBLE AS staff_pick_0, coalesce(staff_pick, 0)::DOUBLE AS staff_pick_1
FROM cleaned"""

STANDARDIZED_ATTRIBUTES = f"""{WITH_FEATURES}
SELECT row_id, {", ".join(f"max(value) FILTER (feature = '{name}') AS {name}" for name in _NUMERIC_COLUMNS)}
FROM scaled GROUP BY row_id"""

UNSCALED_FEATURES = f"""{WITH_FEATURES}
SELECT row_id, label, list(raw_value ORDER BY feature_no) AS features FROM raw_values GROUP BY ALL"""

PREPARED_FEATURES = f"""{WITH_FEATURES}
SELECT row_id, label, list(value ORDER BY feature_no) AS features, count(value) = count(*) AS complete
FROM scaled GROUP BY row_id, label"""

LONG_FEATURES = (
    f"{WITH_FEATURES} SELECT row_id, feature, label, raw_value, value FROM scaled"
)

FEATURE_SCALER = f"{WITH_FEATURES} SELECT * FROM scaler"

ENCODED_NEW_CAMPAIGNS = f"""{WITH_FEATURES},
later AS ({derived_attributes_sql("(SELECT DISTINCT ON (row_id) * FROM new_campaigns)")})
SELECT row_id, label,
    list(({feature_value_sql("feature")} - mean) / coalesce(nullif(deviation, 0), 1) ORDER BY feature_no) AS features,
    category IS NOT NULL AND category NOT IN (SELECT category FROM cleaned WHERE category IS NOT NULL)
        AS unseen_category
FROM later, scaler GROUP BY row_id, label, category"""
