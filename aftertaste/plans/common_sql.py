"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from collections.abc import Iterable

from aftertaste.functions.listings import CUISINE_RULES, US_STATES, Rules
from aftertaste.operators.lexicon import GENERIC_WORDS


def quoted(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def first_match_sql(rules: Rules) -> str:
    branches = [
        f"WHEN contains(categories, '{pattern}') THEN '{name}'"
        for pattern, name in rules
    ]
    return f"CASE {' '.join(branches)} END"


def strip_special_chars(text: str) -> str:
    return rf"regexp_replace({text}, '[^A-Za-z0-9 \t-\r]', '', 'g')"


IN_US = f"state IN ({quoted(US_STATES)})"
IS_US_RESTAURANT = f"{IN_US} AND contains(categories, 'Restaurants')"
CUISINE = first_match_sql(CUISINE_RULES)

RESTAURANTS = f"""(
    SELECT * RENAME (stars AS avg_star), {CUISINE} AS category
    FROM businesses WHERE {IS_US_RESTAURANT} AND category IS NOT NULL
)"""
DISTINCT_REVIEWS = "(SELECT DISTINCT * FROM reviews)"
RESTAURANT_REVIEWS = f"(SELECT * FROM reviews JOIN {RESTAURANTS} USING (business_id))"
DISTINCT_RESTAURANT_REVIEWS = f"(SELECT DISTINCT * FROM {RESTAURANT_REVIEWS})"

BUSINESS_TOPICS = """(
    SELECT DISTINCT business_id, trim(tag, ' ') AS topic
    FROM (SELECT business_id, unnest(string_split(categories, ',')) AS tag FROM businesses)
    WHERE topic <> ''
)"""

LENGTH = f"length({strip_special_chars('text')})"
LOWERCASE_CLEANED = strip_special_chars("lower(text)")
NORMALIZED = rf"regexp_replace({LOWERCASE_CLEANED}, 'not \w+', '', 'g')"
WORDS = f"list_filter(string_split({NORMALIZED}, ' '), lambda piece: piece <> '')"
ALL_WORDS = f"regexp_extract_all({LOWERCASE_CLEANED}, '[a-z0-9]+')"
POLARITY = "CASE WHEN stars > 3 THEN 'positive' WHEN stars < 3 THEN 'negative' END"

STOP_WORDS = "(SELECT lower(word) FROM stop_words)"
LEXICON_ENTRIES = """(
    SELECT 'positive' AS polarity, word FROM positive_words
    UNION ALL SELECT 'negative', word FROM negative_words
)"""
SPECIFIC_WORDS = f"""(
    SELECT DISTINCT * FROM {LEXICON_ENTRIES}
    WHERE CASE polarity WHEN 'positive' THEN word NOT IN ({quoted(GENERIC_WORDS["positive"])})
                        ELSE word NOT IN ({quoted(GENERIC_WORDS["negative"])}) END
)"""

LEXICON_SCORES = f"""(
    SELECT review_id,
           count(*) FILTER (word IN (SELECT word FROM positive_words)) AS positive_hits,
           count(*) FILTER (word IN (SELECT word FROM negative_words)) AS negative_hits,
           positive_hits - negative_hits AS score,
           CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative'
                ELSE 'neutral' END AS word_verdict
    FROM (SELECT review_id, unnest(list_append({WORDS}, NULL)) AS word FROM {DISTINCT_REVIEWS})
    GROUP BY review_id
)"""


def ranked_specific_words(reviews: str, group_cols: str, k: int) -> str:
    """Build SQL for the top ``k`` non-generic words per ``group_cols``, which includes polarity."""
    return f"""(
    SELECT {group_cols}, word, count(*) AS occurrences,
           row_number() OVER (PARTITION BY {group_cols} ORDER BY count(*) DESC, word) AS word_rank
    FROM (SELECT * EXCLUDE (text), {POLARITY} AS polarity, unnest({WORDS}) AS word FROM {reviews})
    JOIN {SPECIFIC_WORDS} USING (polarity, word)
    GROUP BY {group_cols}, word QUALIFY word_rank <= {k}
)"""


def _extract_typed(path: str, json_types: str, sql_type: str) -> str:
    value = f"TRY_CAST(json_extract_string(record, '$.{path}') AS {sql_type})"
    return f"CASE WHEN json_type(record, '$.{path}') IN ({json_types}) THEN {value} END"


def _extract_string(path: str) -> str:
    return _extract_typed(path, "'VARCHAR'", "VARCHAR")


def _extract_integer(path: str) -> str:
    return _extract_typed(path, "'BIGINT', 'UBIGINT'", "BIGINT")


def _extract_number(path: str) -> str:
    return _extract_typed(path, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")


JSON_OBJECT = """CASE WHEN json_valid(raw_line) THEN
    CASE WHEN json_type(raw_line) = 'OBJECT' THEN raw_line::JSON END END"""


def _validate_lines(table: str, key: str) -> str:
    return rf"""(
    SELECT line_id, received_at,
           CASE WHEN regexp_full_match(raw_line, '[ \t-\r]*') THEN 'blank'
                WHEN object IS NULL THEN 'malformed'
                WHEN json_type(object, '$.{key}') = 'VARCHAR' THEN 'ok'
                ELSE 'no_id' END AS line_status,
           CASE WHEN line_status = 'ok' THEN object END AS record
    FROM (SELECT *, {JSON_OBJECT} AS object FROM {table})
)"""


PARSED_REVIEW_LINES = rf"""(
    SELECT line_id, received_at, line_status,
           {_extract_string("review_id")} AS review_id, {_extract_string("user_id")} AS user_id,
           {_extract_string("business_id")} AS business_id, {_extract_number("stars")} AS stars,
           {_extract_integer("useful")} AS useful, {_extract_integer("funny")} AS funny, {_extract_integer("cool")} AS cool,
           {_extract_string("text")} AS text,
           CASE WHEN regexp_full_match(
                    {_extract_string("review_date")}, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime({_extract_string("review_date")}, '%Y-%m-%d %H:%M:%S') END AS review_date
    FROM {_validate_lines("review_lines", "review_id")}
)"""

PARSED_BUSINESS_LINES = f"""(
    SELECT line_id, received_at, line_status, json_keys(record) AS named,
           {_extract_string("business_id")} AS business_id, {_extract_string("business_name")} AS business_name,
           {_extract_string("city")} AS city, {_extract_string("state")} AS state, {_extract_number("stars")} AS stars,
           {_extract_integer("is_open")} AS is_open, {_extract_string("categories")} AS categories,
           {_extract_string("attributes.price_range")} AS price_range,
           {_extract_string("opening_hours.monday")} AS monday
    FROM {_validate_lines("business_lines", "business_id")}
)"""

LATEST_REVIEW_LINES = f"""(
    SELECT *, count(*) OVER (PARTITION BY review_id) AS line_count
    FROM {PARSED_REVIEW_LINES} WHERE line_status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY received_at DESC, line_id DESC) = 1
)"""

CURRENT_REVIEWS = f"""(
    SELECT review_id, user_id, business_id, stars, text, review_date,
           if(review_id IN (SELECT review_id FROM reviews), 'updated', 'inserted') AS merge_action
    FROM {LATEST_REVIEW_LINES}
    UNION ALL
    SELECT review_id, user_id, business_id, stars, text, review_date, 'kept'
    FROM {DISTINCT_REVIEWS} ANTI JOIN {LATEST_REVIEW_LINES} USING (review_id)
)"""
