"""DuckDB reference queries for :mod:`aftertaste.plans.deliveries`."""

from aftertaste.plans.common_sql import (
    CUISINE,
    CURRENT_REVIEWS,
    DISTINCT_REVIEWS,
    IS_US_RESTAURANT,
    JSON_OBJECT,
    LENGTH,
    PARSED_BUSINESS_LINES,
    PARSED_REVIEW_LINES,
    RESTAURANTS,
)
from aftertaste.plans.sentiment_sql import ACCURACY, classifier_ctes, labelled

_NUMBERED_REVIEWS = (
    "(SELECT *, row_number() OVER (PARTITION BY review_id) AS nth FROM reviews)"
)

_CHECKS = (
    ("state_null", "businesses", "state IS NULL"),
    ("categories_null", "businesses", "categories IS NULL"),
    (
        "unreviewed",
        "businesses",
        "(business_id IN (SELECT business_id FROM reviews)) IS NOT TRUE",
    ),
    ("repeated", _NUMBERED_REVIEWS, "nth > 1"),
    ("business_null", "reviews", "business_id IS NULL"),
    (
        "orphan",
        "reviews",
        "business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM businesses)",
    ),
    ("stars_null", "reviews", "stars IS NULL"),
    ("stars_odd", "reviews", "stars NOT IN (1, 2, 3, 4, 5)"),
    ("text_null", "reviews", "text IS NULL"),
    ("text_unusable", "reviews", "NOT regexp_matches(text, '[A-Za-z0-9]')"),
)

INPUT_VALIDATION_REPORT = "UNION ALL".join(f"""
SELECT '{name}' AS check_name, count(*) AS checked_rows, count(*) FILTER ({condition}) AS failed_rows
FROM {table}
""" for name, table, condition in _CHECKS)

JSON_SCHEMA_DISCOVERY = f"""
WITH RECURSIVE objects AS (
    SELECT source_table, line_id, {JSON_OBJECT} AS object
    FROM (SELECT 'business_lines' AS source_table, * FROM business_lines
          UNION ALL SELECT 'review_lines', * FROM review_lines)
    WHERE object IS NOT NULL
),
fields(source_table, line_id, field_path, content) AS (
    SELECT source_table, line_id, NULL::VARCHAR, object FROM objects
    UNION ALL
    SELECT source_table, line_id, concat_ws('.', field_path, name), member
    FROM (SELECT *, unnest(json_keys(content)) AS name, unnest(content -> '$.*') AS member
          FROM fields WHERE json_type(content) = 'OBJECT')
)
SELECT source_table, field_path,
       CASE WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(content) = 'VARCHAR' THEN 'string'
            ELSE lower(json_type(content)) END AS json_type,
       count(DISTINCT line_id) AS line_count, line_count / any_value(all_lines) AS line_share
FROM fields JOIN (SELECT source_table, count(*) AS all_lines FROM objects GROUP BY 1)
USING (source_table)
WHERE field_path IS NOT NULL GROUP BY 1, 2, 3
"""

REVIEW_JSON_INGEST = f"SELECT * EXCLUDE (received_at) FROM {PARSED_REVIEW_LINES}"

BUSINESS_JSON_INGEST = (
    f"SELECT * EXCLUDE (received_at, named) FROM {PARSED_BUSINESS_LINES}"
)

REVIEW_UPSERT = f"SELECT * FROM {CURRENT_REVIEWS}"

_LAST_NAMED_VALUES = ",".join(
    f"""
       first({name} ORDER BY received_at DESC NULLS LAST, line_id DESC)
           FILTER (line_id IS NULL OR list_contains(named, '{name}')) AS {name}"""
    for name in ("business_name", "city", "state", "stars", "is_open", "categories")
)

BUSINESS_UPSERT = f"""
SELECT business_id,{_LAST_NAMED_VALUES},
       CASE count(line_id) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted'
            ELSE 'updated' END AS merge_action
FROM (FROM businesses UNION ALL BY NAME FROM {PARSED_BUSINESS_LINES} WHERE line_status = 'ok')
GROUP BY business_id
"""

BUSINESS_INDEX_REPLACE = f"""
SELECT business_id, line_id, business_name, state, stars, categories
FROM {PARSED_BUSINESS_LINES} WHERE line_status = 'ok'
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY received_at DESC, line_id DESC) = 1
"""

TEXT_LENGTH_REFRESH = f"""
SELECT stars AS review_star, category, avg({LENGTH}) AS average_text_length
FROM {CURRENT_REVIEWS} JOIN {RESTAURANTS} USING (business_id) GROUP BY ALL
"""

RESTAURANT_CATALOG_REFRESH = f"""
SELECT business_id, old_category, CASE WHEN {IS_US_RESTAURANT} THEN {CUISINE} END AS new_category
FROM ({BUSINESS_UPSERT})
LEFT JOIN (SELECT business_id, category AS old_category FROM {RESTAURANTS}) USING (business_id)
WHERE old_category IS DISTINCT FROM new_category
"""

_OLD_AND_NEW_ROWS = f"""(
    SELECT text, label, trains, smoothing, 'stored' AS model
    FROM {labelled(DISTINCT_REVIEWS)} WHERE trains
    UNION ALL
    SELECT text, label, trains, smoothing, 'stored'
    FROM {labelled(CURRENT_REVIEWS)} WHERE NOT trains
    UNION ALL
    SELECT text, label, trains, smoothing, 'refreshed' FROM {labelled(CURRENT_REVIEWS)}
)"""

SENTIMENT_MODEL_REFRESH = f"""{classifier_ctes(_OLD_AND_NEW_ROWS)}
SELECT model AS model_name, count(*) FILTER (trains) AS train_rows,
       count(*) FILTER (NOT trains) AS test_rows, {ACCURACY} FILTER (NOT trains) AS accuracy
FROM unnest(['stored', 'refreshed']) models(model) LEFT JOIN scored USING (model) GROUP BY model
"""
