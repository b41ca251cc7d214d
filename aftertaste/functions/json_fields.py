"""Strictly typed field extraction from JSON objects stored in a VARIANT column.

Spark's JSON reader coerces values: it would read ``17`` as the string "17". Here a type mismatch
yields null for that field without affecting the other fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from aftertaste.functions.sql_text import quote_identifier, is_in, literal

# Accepted VARIANT types for each target column type.
_ACCEPTED_VARIANT_TYPES = {
    StringType(): ("STRING",),
    LongType(): ("BIGINT",),
    DoubleType(): ("BIGINT", "DECIMAL", "DOUBLE"),
    BooleanType(): ("BOOLEAN",),
}

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def extract_typed_field(variant_col: str, field: StructField) -> Column:
    """Extract the field's value, or null on a type mismatch. Structs are read recursively."""
    return expr(_typed_field_sql(quote_identifier(variant_col), field))


def json_type(variant_col: str) -> Column:
    """Return the raw JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    return expr(f"""CASE {_variant_type_sql(quote_identifier(variant_col))}
            WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END""")


def _typed_field_sql(variant_sql: str, field: StructField) -> str:
    value_sql = _variant_get_sql(variant_sql, field.name)
    target_type = field.dataType
    if isinstance(target_type, StructType):
        fields_sql = ", ".join(
            f"{literal(child.name)}, {_typed_field_sql(value_sql, child)}"
            for child in target_type
        )
        return f"CASE WHEN {_variant_type_sql(value_sql)} = 'OBJECT' THEN named_struct({fields_sql}) END"
    if isinstance(target_type, TimestampNTZType):
        timestamp_sql = f"regexp_substr(try_cast({value_sql} AS string), {literal(_TIMESTAMP_PATTERN)})"
        return f"try_cast({timestamp_sql} AS timestamp_ntz)"
    if target_type not in _ACCEPTED_VARIANT_TYPES:
        raise TypeError(f"Cannot read {field.name} as {target_type.simpleString()}")
    type_matches = is_in(
        _variant_type_sql(value_sql), _ACCEPTED_VARIANT_TYPES[target_type]
    )
    return f"CASE WHEN {type_matches} THEN try_cast({value_sql} AS {target_type.simpleString()}) END"


def _variant_get_sql(variant_sql: str, field_name: str) -> str:
    json_path = f'$["{field_name}"]'
    return f"try_variant_get({variant_sql}, {literal(json_path)})"


def _variant_type_sql(variant_sql: str) -> str:
    """Build SQL for the type name without parameters: ``DECIMAL(2,1)`` becomes ``DECIMAL``."""
    return f"substring_index(substring_index(schema_of_variant({variant_sql}), '<', 1), '(', 1)"
