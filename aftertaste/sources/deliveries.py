"""Parse and validate deliveries: incremental loads of raw JSON lines that may be malformed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    json_object_keys,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from aftertaste.functions.json_fields import extract_typed_field
from aftertaste.functions.text import is_blank
from aftertaste.sources import schemas

OK = "ok"

# Ordering columns for lines with the same key; the highest values mark the latest line.
ARRIVAL_ORDER = ("received_at", "line_id")


@dataclass(frozen=True)
class Feed:
    """Defines the expected ``schema`` and primary ``key`` of a feed's records."""

    name: str
    schema: StructType
    key: str
    has_partial_lines: bool = False

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse each line into typed columns and add ``line_status``. For feeds with partial
        updates, also add ``named_fields``, the JSON keys present in the line.

        The status is 'blank', 'malformed' (not exactly one JSON object), 'no_id' or 'ok'. Only
        'ok' lines have field values, and only invalid lines keep ``raw_line``. Supports streaming.
        """
        status = (
            when(is_blank("raw_line"), "blank")
            .when(col("record").isNull(), "malformed")
            .when(
                extract_typed_field("record", self.schema[self.key]).isNull(), "no_id"
            )
            .otherwise(OK)
        )
        is_valid = col("line_status") == OK
        parsed_df = with_parsed_record(lines).withColumn("line_status", status)
        if self.has_partial_lines:
            field_names = when(is_valid, json_object_keys("raw_line"))
            parsed_df = parsed_df.withColumn("named_fields", field_names)
        parsed_df = parsed_df.withColumn("raw_line", when(~is_valid, col("raw_line")))
        parsed_df = parsed_df.withColumn("record", when(is_valid, col("record")))
        fields = {
            field.name: extract_typed_field("record", field) for field in self.schema
        }
        return parsed_df.withColumns(fields).drop("record")

    def records(self, parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Return valid records with their schema fields, ordering columns and ``extra_cols``."""
        valid_df = parsed_df.filter(col("line_status") == OK)
        return valid_df.select(*self.schema.names, *ARRIVAL_ORDER, *extra_cols)


REVIEW_FEED = Feed("reviews", schemas.REVIEW, "review_id")
BUSINESS_FEED = Feed(
    "businesses", schemas.BUSINESS, "business_id", has_partial_lines=True
)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return invalid lines with the metadata needed to trace and repair them."""
    invalid_df = parsed_df.filter(col("line_status") != OK)
    return invalid_df.select(
        "line_id", "file_name", "received_at", "line_status", "raw_line"
    )


def with_parsed_record(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into a VARIANT ``record``, or null if it is not exactly one JSON object.

    JSON allows duplicate keys, in which case the last value wins. Spark requires
    ``spark.sql.variant.allowDuplicateKeys`` to parse them, so this enables it on the session.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    line = col("raw_line")
    # Spark ignores anything after the first JSON value. Parsing [line, checksum] detects trailing
    # content, because the checksum is then no longer the second element.
    checksum = xxhash64(line)
    wrapped = concat(lit("["), line, lit(","), checksum.cast("string"), lit("]"))
    is_single_value = try_variant_get("_pair", "$[1]", "bigint") == checksum
    is_object = line.rlike(r"^\s*\{")
    record = when(
        is_single_value & is_object, try_variant_get("_pair", "$[0]", "variant")
    )
    parsed_df = lines.withColumn("_pair", try_parse_json(wrapped))
    return parsed_df.withColumn("record", record).drop("_pair")
