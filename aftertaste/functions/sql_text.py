"""Quoting and escaping helpers for Spark SQL expression strings.

Each ``Column`` operation makes several Py4J calls to the JVM. Expressions generated from a long
list or a schema are therefore built as SQL strings, which need only one call.
"""

from __future__ import annotations

from collections.abc import Iterable

# Escape "$" because Spark applies ${...} variable substitution before parsing SQL.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: str) -> str:
    """Return ``value`` as an escaped SQL string literal."""
    return f"'{value.translate(_ESCAPES)}'"


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks."""
    return f"`{name.replace('`', '``')}`"


def is_in(expression: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate over strings, or ``false`` if ``values`` is empty."""
    values_sql = ", ".join(map(literal, values))
    return f"({expression} IN ({values_sql}))" if values_sql else "false"
