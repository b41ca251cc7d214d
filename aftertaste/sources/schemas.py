"""Explicit input schemas, which avoid an extra scan for schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()

_WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


BUSINESS = _struct(
    business_id=_STRING,
    business_name=_STRING,
    address=_STRING,
    city=_STRING,
    state=_STRING,
    postal_code=_STRING,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    stars=_DOUBLE,
    is_open=_LONG,
    attributes=_struct(
        price_range=_STRING, takeout=_STRING, delivery=_STRING, noise_level=_STRING
    ),
    categories=_STRING,
    opening_hours=_struct(**dict.fromkeys(_WEEKDAYS, _STRING)),
)

REVIEW = _struct(
    review_id=_STRING,
    user_id=_STRING,
    business_id=_STRING,
    stars=_DOUBLE,
    useful=_LONG,
    funny=_LONG,
    cool=_LONG,
    text=_STRING,
    review_date=_TIME,
)

DELIVERED_LINE = _struct(
    line_id=_LONG, file_name=_STRING, received_at=_TIME, raw_line=_STRING
)

UNRATED_TEXT = _struct(
    text_id=_LONG, business_id=_STRING, posted_at=_TIME, text=_STRING
)

WORD = _struct(word=_STRING)
