"""Readers for JSON Lines files, word lists and in-memory strings."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

JSON_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def read_json_lines(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Read one JSON object per line. If ``schema`` is omitted, inferring it costs a full scan.

    Unparseable values become null, or fail the job if ``strict`` is set. To quarantine invalid
    lines instead, use :mod:`aftertaste.sources.deliveries`.
    """
    reader = spark.read.option("timestampNTZFormat", JSON_TIME_FORMAT)
    return reader.json(path, schema=schema, mode="FAILFAST" if strict else "PERMISSIVE")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line into ``raw_line``, using LF as the only line separator."""
    return spark.read.text(path, lineSep="\n").toDF("raw_line")


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``word`` per line verbatim, with no trimming, case folding or comment handling."""
    return spark.read.text(path).toDF("word")


def from_texts(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a ``(text_id, text)`` DataFrame from a small list, numbered from 0 in input order."""
    if isinstance(texts, str):
        raise TypeError("texts must be a list of strings, not one string")
    ids = pa.array(range(len(texts)), pa.int64())
    return spark.createDataFrame(
        pa.table({"text_id": ids, "text": pa.array(texts, pa.string())})
    )
