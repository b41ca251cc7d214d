"""Schema inference for JSON Lines: every field found in any line becomes a column."""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, schema_of_variant_agg

# Each field becomes a column. Exceeding this limit indicates data values are used as JSON keys.
MAX_FIELDS = 10_000

# Maps VARIANT value types that are not valid column types to their replacements.
_COLUMN_TYPES = {"OBJECT<>": "VARIANT", "OBJECT<": "STRUCT<", "VOID": "STRING"}
_QUOTED_NAME_OR_TYPE = re.compile(r"`[^`]*`|\bOBJECT<>?|\bVOID\b(?!:)")


def infer_fields(df: DataFrame, variant_col: str) -> dict[str, str]:
    """Infer the name and type of each field in ``variant_col`` by scanning all rows.

    A field whose type differs between rows stays a VARIANT, so no value is changed or lost.
    """
    grouped = df.select(
        explode(_variant_to_map(variant_col)).alias("name", "value")
    ).groupBy("name")
    field_types = grouped.agg(schema_of_variant_agg("value")).take(MAX_FIELDS + 1)
    if len(field_types) > MAX_FIELDS:
        raise ValueError(f"The lines have more than {MAX_FIELDS} different fields")
    return {
        name: _column_type(variant_type) for name, variant_type in sorted(field_types)
    }


def field_columns(
    variant_col: str,
    fields: dict[str, str],
    reserved_names: Collection[str],
    prefix: str,
) -> dict[str, Column]:
    """Build a column per field, adding ``prefix`` to resolve case-insensitive name collisions."""
    columns = {}
    used_names = {name.lower() for name in reserved_names}
    for name, data_type in fields.items():
        unique_name = name
        while unique_name.lower() in used_names:
            unique_name = prefix + unique_name
        used_names.add(unique_name.lower())
        columns[unique_name] = _variant_to_map(variant_col)[name].try_cast(data_type)
    return columns


def _variant_to_map(variant_col: str) -> Column:
    return col(variant_col).cast("map<string, variant>")


def _column_type(variant_type: str) -> str:
    # Spark cannot store a struct with field names that differ only in case.
    names = set(re.findall(r"(\w+|`[^`]*`): ", variant_type))
    if len({name.lower() for name in names}) < len(names):
        return "VARIANT"
    return _QUOTED_NAME_OR_TYPE.sub(
        lambda m: _COLUMN_TYPES.get(m[0], m[0]), variant_type
    )
