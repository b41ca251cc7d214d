"""Join restaurants and reviews directly from JSON Lines, preserving all source fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_json
from pyspark.sql.types import StructType

from aftertaste.functions.json_fields import extract_typed_field
from aftertaste.operators.restaurants import join_reviews, select_restaurants
from aftertaste.sources import schemas
from aftertaste.sources.deliveries import with_parsed_record
from aftertaste.sources.inferred import field_columns, infer_fields
from aftertaste.workspace import materialize

SUMMARY_COLUMNS = (
    "business_id",
    "review_id",
    "category",
    "avg_star",
    "review_star",
    "business_fields",
    "review_fields",
)


def join_json_lines(business_lines: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Join restaurant and review JSON lines (``raw_line``) on ``business_id``.

    ``SUMMARY_COLUMNS`` come first, the last two holding the full records as JSON. Every other field
    found in any line follows as a column, prefixed with ``business_`` or ``review_`` on a name
    collision. Lines that are not a single JSON object with a string ``business_id`` are skipped.
    """
    businesses = _parse_lines(
        business_lines, schemas.BUSINESS, "business", "state", "categories"
    )
    reviews = _parse_lines(review_lines, schemas.REVIEW, "review", "review_id")
    restaurants = materialize(
        select_restaurants(businesses).drop("state", "categories")
    )
    joined = join_reviews(restaurants, reviews).withColumns(
        {"business_fields": to_json("business"), "review_fields": to_json("review")}
    )
    columns = {name: col(name) for name in SUMMARY_COLUMNS}
    for side, parsed in (("business", businesses), ("review", reviews)):
        fields = infer_fields(parsed, side)
        for summary_field in ("business_id", f"{side}_id", "stars"):
            fields.pop(summary_field, None)
        columns |= field_columns(side, fields, columns, f"{side}_")
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def _parse_lines(
    lines: DataFrame, schema: StructType, record_col: str, *extra_fields: str
) -> DataFrame:
    """Parse each valid line once into the VARIANT ``record_col`` and the required typed columns."""
    field_names = "business_id", "stars", *extra_fields
    typed_cols = [
        extract_typed_field("record", schema[name]).alias(name) for name in field_names
    ]
    parsed = materialize(
        with_parsed_record(lines).select(*typed_cols, col("record").alias(record_col))
    )
    return parsed.filter(col("business_id").isNotNull())
