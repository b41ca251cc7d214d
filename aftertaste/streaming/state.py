"""Helpers that use Spark's streaming state to keep results exact when micro-batches are retried."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from aftertaste.sinks.keyed_table import KeyedTable
from aftertaste.workspace import cached


def build_upsert_writer(aggregates: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a writer that upserts updated groups into a table keyed by the grouping columns.

    Each group is written with its full value rather than a delta, so batch retries are idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df, assume_unique=True)

    return aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)


def foreach_deduplicated_batch(
    reviews: DataFrame,
    columns: Sequence[str],
    handler: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Deduplicate reviews across micro-batches and pass the given columns to ``handler``.

    A streaming ``dropDuplicates`` would shuffle all duplicates of a review to one task, whereas an
    aggregation combines them map-side first. A review is new if all its occurrences have the same
    batch timestamp.
    """
    selected_df = reviews.select("review_id", *columns)
    timestamped_df = selected_df.withColumn("_batch", current_timestamp())
    flagged_df = timestamped_df.groupBy(*selected_df.columns).agg(
        (F.min("_batch") == F.max("_batch")).alias("_new")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.filter("_new").drop("review_id", "_new")) as new_reviews:
            # State is only committed if the batch is evaluated, which ``handler`` might not do.
            new_reviews.count()
            handler(new_reviews, batch_id)

    return flagged_df.writeStream.outputMode("update").foreachBatch(process_batch)
