"""Streaming jobs that consume raw JSON lines from deliveries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, window
from pyspark.sql.streaming import StreamingQuery

from aftertaste.incremental.ingest import screened
from aftertaste.operators.keys import latest_per_key
from aftertaste.sinks.folded_table import FoldedTable
from aftertaste.sinks.keyed_table import KeyedTable
from aftertaste.sources.deliveries import ARRIVAL_ORDER, OK, REVIEW_FEED
from aftertaste.streaming.runner import StreamTarget
from aftertaste.streaming.state import build_upsert_writer


def latest_reviews(target: StreamTarget) -> FoldedTable:
    """Return the output table of :func:`upsert_latest_reviews`."""

    def deduplicate(versions: DataFrame) -> DataFrame:
        return latest_per_key(
            versions, ["review_id"], ARRIVAL_ORDER, summing=["line_count"]
        )

    return FoldedTable(target.spark, target.path("latest_reviews"), deduplicate)


def upsert_latest_reviews(lines: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Upsert each review's last received version, counting its valid lines in ``line_count``.

    State is stored in the table itself, so late data is never dropped and micro-batches do not
    need to look up existing rows.
    """
    table = latest_reviews(target)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with screened(batch_df, REVIEW_FEED, target.folder) as valid_df:
            table.add(valid_df.withColumn("line_count", lit(1)), batch_id)

    return target.start("latest_reviews", lines.writeStream.foreachBatch(upsert_batch))


def delivery_health(target: StreamTarget) -> KeyedTable:
    """Return the output table of :func:`monitor_deliveries`."""
    return KeyedTable(target.spark, target.path("delivery_health"), ["hour_start"])


def monitor_deliveries(
    lines: DataFrame, target: StreamTarget, late_after: timedelta = timedelta(hours=24)
) -> StreamingQuery:
    """Count total, invalid, undated and late review lines per hourly window.

    There is no watermark, so no line is dropped. The state is one row per hour.
    """
    is_valid = col("line_status") == OK
    delay = col("received_at") - col("review_date")
    hourly_counts = (
        REVIEW_FEED.parse(lines)
        .groupBy(window("received_at", "1 hour").alias("hour_start"))
        .agg(
            count("*").alias("line_count"),
            count_if(~is_valid).alias("bad_lines"),
            count_if(is_valid & col("review_date").isNull()).alias("undated_lines"),
            count_if(delay > lit(late_after)).alias("late_lines"),
        )
        .withColumn("hour_start", col("hour_start.start"))
    )
    return target.start(
        "delivery_health", build_upsert_writer(hourly_counts, delivery_health(target))
    )
