"""Helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    min_by,
    sha2,
    struct,
    xxhash64,
)

from aftertaste.operators.sizing import fits_broadcast, vocabulary_broadcast_limit


def wrap_in_struct(documents: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``document`` struct and add the derived ``columns`` alongside it."""
    derived_columns = [column.alias(name) for name, column in columns.items()]
    return documents.select(struct("*").alias("document"), *derived_columns)


def null_safe_key(value: Column | str) -> Column:
    """Return a non-null string join key so that nulls match. The key for null sorts last."""
    string_value = (col(value) if isinstance(value, str) else value).cast("string")
    return coalesce(concat(lit("="), string_value), lit("null"))


def filter_by_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter documents with a 'left_semi' or 'left_anti' join to a materialized ``doc_id`` table.

    The ids are broadcast if they are small enough; otherwise the documents are shuffled.
    """
    ids = ids.select("doc_id")
    if fits_broadcast(ids, vocabulary_broadcast_limit(ids.sparkSession)):
        ids = broadcast(ids)
    return (
        wrap_in_struct(documents, doc_id=col("doc_id"))
        .join(ids, "doc_id", how)
        .select("document.*")
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id`` and ``text``, chosen by row hash regardless of input order."""
    wrapped = wrap_in_struct(
        documents, doc_id=col("doc_id"), fingerprint=sha2("text", 256)
    )
    canonical_row = min_by("document", xxhash64(col("document").cast("string"))).alias(
        "document"
    )
    return (
        wrapped.groupBy("doc_id", "fingerprint").agg(canonical_row).select("document.*")
    )
