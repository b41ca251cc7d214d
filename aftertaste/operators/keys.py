"""Deduplication and aggregation by key.

These all use aggregations rather than window functions. With map-side partial aggregation, each
task shuffles only one row per key, regardless of skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    count,
    first,
    lit,
    max_by,
    struct,
    to_json,
)


def deduplicate_reviews(reviews: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate by ``review_id``, shuffling and returning only that key and ``columns``."""
    return reviews.select("review_id", *columns).dropDuplicates(["review_id"])


def sum_per_key(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum each measure by key, preserving the column names."""
    return rows.groupBy(*keys).sum(*measures).toDF(*keys, *measures)


def adjust_sums(
    sums: DataFrame, added: DataFrame, removed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``added`` to ``sums`` and subtract ``removed`` by key. All must have the same columns."""
    measures = _non_key_columns(sums, keys)
    negated = removed.withColumns({name: -col(name) for name in measures})
    return sum_per_key(sums.unionByName(added).unionByName(negated), keys, measures)


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    summing: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Columns in ``summing`` are instead summed over all rows with that key.
    """
    latest = max_by(
        struct(*_non_key_columns(rows, [*keys, *summing])), struct(*order_by)
    )
    sums = [F.sum(name).alias(name) for name in summing]
    grouped = rows.groupBy(*keys).agg(latest.alias("_row"), *sums)
    return grouped.select(*keys, *summing, "_row.*").select(*rows.columns)


def require_unique(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``rows`` with an assertion that fails on duplicate keys at execution time."""
    first_row = first(struct(*_non_key_columns(rows, keys)))
    grouped = rows.groupBy(*keys).agg(
        first_row.alias("_row"), count("*").alias("_rows")
    )
    error_message = concat(
        lit("More than one row has the key "), to_json(struct(*keys))
    )
    validated = grouped.filter(assert_true(col("_rows") == 1, error_message).isNull())
    return validated.select(*keys, "_row.*").select(*rows.columns)


def _non_key_columns(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in rows.columns if name not in keys]
