"""Column expressions for a business listing's region, tags and cuisine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    expr,
    sort_array,
    split,
    transform,
    trim,
)

from aftertaste.functions.sql_text import quote_identifier, is_in, literal

# Postal codes of the 50 US states and the District of Columbia.
US_STATES = (
    "AK",
    "AL",
    "AR",
    "AZ",
    "CA",
    "CO",
    "CT",
    "DC",
    "DE",
    "FL",
    "GA",
    "HI",
    "IA",
    "ID",
    "IL",
    "IN",
    "KS",
    "KY",
    "LA",
    "MA",
    "MD",
    "ME",
    "MI",
    "MN",
    "MO",
    "MS",
    "MT",
    "NC",
    "ND",
    "NE",
    "NH",
    "NJ",
    "NM",
    "NV",
    "NY",
    "OH",
    "OK",
    "OR",
    "PA",
    "RI",
    "SC",
    "SD",
    "TN",
    "TX",
    "UT",
    "VA",
    "VT",
    "WA",
    "WI",
    "WV",
    "WY",
)

# Cuisines included in reports, in descending priority order.
CUISINES = (
    "American",
    "Mexican",
    "Italian",
    "Japanese",
    "Chinese",
    "Thai",
    "Mediterranean",
    "French",
    "Vietnamese",
    "Greek",
    "Indian",
    "Korean",
    "Hawaiian",
    "African",
    "Spanish",
    "Middle_eastern",
)

RESTAURANT_TAG = "Restaurants"

# Each rule is a (substring, label) pair matched against a listing's categories.
Rules = Sequence[tuple[str, str]]

CUISINE_RULES: Rules = tuple((cuisine, cuisine) for cuisine in CUISINES)

# Distinguishes Latin American from American and matches the standard spelling of Middle Eastern.
REVISED_CUISINE_RULES: Rules = (
    ("Latin American", "Latin American"),
    *CUISINE_RULES,
    ("Middle Eastern", "Middle_eastern"),
)


def in_states(states: Sequence[str] = US_STATES, state_col: str = "state") -> Column:
    """Check whether the state exactly matches one of the given codes."""
    return expr(is_in(quote_identifier(state_col), states))


def has_tag(tag: str = RESTAURANT_TAG, categories: str = "categories") -> Column:
    """Check whether the categories contain ``tag`` as a case-sensitive substring."""
    return expr(_contains_sql(categories, tag))


def cuisine(rules: Rules = CUISINE_RULES, categories: str = "categories") -> Column:
    """Return the label of the first rule that matches anywhere in the categories, or null."""
    when_clauses = [
        f"WHEN {_contains_sql(categories, tag)} THEN {literal(label)}"
        for tag, label in rules
    ]
    return expr(
        f"CASE {' '.join(when_clauses)} END" if when_clauses else "CAST(NULL AS string)"
    )


def topics(categories: str = "categories", separator: str = ",") -> Column:
    """Return a listing's distinct, trimmed, non-empty tags, sorted by code point."""
    tags = transform(split(categories, separator), lambda tag: trim(tag))
    return sort_array(array_distinct(array_remove(tags, "")))


def _contains_sql(column: str, tag: str) -> str:
    return f"contains({quote_identifier(column)}, {literal(tag)})"
