"""Ingestion of raw lines: load valid records and quarantine invalid ones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aftertaste.folders import join_path
from aftertaste.operators.sizing import repartition_if_small
from aftertaste.sinks.keyed_table import KeyedTable
from aftertaste.sources.deliveries import OK, Feed, get_rejected_lines
from aftertaste.workspace import cached


def get_quarantine_table(spark: SparkSession, folder: str, feed: Feed) -> KeyedTable:
    """Return the feed's table of rejected lines, keyed by ``line_id`` so reruns are idempotent."""
    return KeyedTable(spark, join_path(folder, f"{feed.name}_quarantine"), ["line_id"])


@contextmanager
def screened(
    lines: DataFrame, feed: Feed, folder: str, *extra: str
) -> Iterator[DataFrame]:
    """Parse the lines once, quarantine invalid ones in ``folder``, and yield the valid records."""
    with cached(feed.parse(repartition_if_small(lines))) as parsed_df:
        get_quarantine_table(lines.sparkSession, folder, feed).upsert(
            get_rejected_lines(parsed_df), assume_unique=True
        )
        yield feed.records(parsed_df, *extra)


def ingest(lines: DataFrame, feed: Feed, folder: str) -> DataFrame:
    """Upsert valid lines into a typed table and invalid ones into quarantine, by ``line_id``.

    Returns the union of both tables, with a ``line_status`` for each line.
    """
    spark = lines.sparkSession
    ingested_table = KeyedTable(
        spark, join_path(folder, f"{feed.name}_ingested"), ["line_id"]
    )
    with screened(lines, feed, folder, "file_name") as valid_df:
        ingested_table.upsert(valid_df, assume_unique=True)
    ingested_df = ingested_table.read().withColumn("line_status", lit(OK))
    return ingested_df.unionByName(
        get_quarantine_table(spark, folder, feed).read(), allowMissingColumns=True
    )
