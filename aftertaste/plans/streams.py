"""Streaming jobs run as backfills over a stored table until all of its rows are processed.

Each plan returns the job's published output. A stopped job resumes from its checkpoint when
rerun with the same ``output_dir``. To consume a live source, use :mod:`aftertaste.streaming`.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aftertaste.functions.ratings import POLARITIES
from aftertaste.operators.joins import laid_out
from aftertaste.operators.lexicon import GENERIC_WORDS, Lexicon
from aftertaste.operators.restaurants import select_restaurants
from aftertaste.operators.sizing import estimate_partition_count
from aftertaste.plans.sentiment import get_or_train_model_path
from aftertaste.sinks.reports import Reports
from aftertaste.sources.tables import Tables
from aftertaste.streaming import lines, reviews
from aftertaste.streaming.replay import replay
from aftertaste.streaming.runner import StreamTarget
from aftertaste.workspace import resolve_output_folder


def stream_review_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each review from a stream of raw JSON lines."""
    tables = Tables(spark, data_dir)
    stream_df, target = _prepare_backfill(tables, "review_lines", output_dir)
    lines.upsert_latest_reviews(stream_df, target).awaitTermination()
    fields = ["business_id", "stars", "text", "review_date"]
    latest_reviews = lines.latest_reviews(target).read()
    return latest_reviews.select(
        "review_id", "line_id", "received_at", *fields, "line_count"
    )


def stream_delivery_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count invalid, undated and late review lines per ingestion hour."""
    tables = Tables(spark, data_dir)
    stream_df, target = _prepare_backfill(tables, "review_lines", output_dir)
    lines.monitor_deliveries(stream_df, target).awaitTermination()
    return lines.delivery_health(target).read()


def stream_text_length(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the published text length report from the review stream."""
    tables = Tables(spark, data_dir)
    stream_df, target = _prepare_backfill(tables, "reviews", output_dir)
    with _prepare_restaurant_lookup(tables, target) as restaurants:
        reviews.maintain_length_report(
            stream_df, restaurants, target
        ).awaitTermination()
    return Reports(spark, target.folder).text_length.read()


def stream_top_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the positive and negative word rankings from the review stream."""
    tables = Tables(spark, data_dir)
    stream_df, target = _prepare_backfill(tables, "reviews", output_dir)
    lexicon = Lexicon.of(tables.positive_words, tables.negative_words).without(
        GENERIC_WORDS
    )
    with _prepare_restaurant_lookup(tables, target) as restaurants:
        reviews.maintain_word_rankings(
            stream_df, restaurants, lexicon, target
        ).awaitTermination()
    reports = Reports(spark, target.folder)
    positive, negative = (
        reports.ranking(polarity).read().select(lit(polarity).alias("polarity"), "*")
        for polarity in POLARITIES
    )
    return positive.union(negative)


def stream_daily_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count daily positive and negative reviews per cuisine, handling late and duplicate rows."""
    tables = Tables(spark, data_dir)
    stream_df, target = _prepare_backfill(tables, "reviews", output_dir)
    with _prepare_restaurant_lookup(tables, target) as restaurants:
        reviews.maintain_daily_ratings(
            stream_df, restaurants, target
        ).awaitTermination()
    return reviews.daily_ratings(target).read().drop("star_count", "star_sum")


def stream_complaint_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect bursts of three or more negative reviews per business, with a 72-hour session gap."""
    tables = Tables(spark, data_dir)
    stream_df, target = _prepare_backfill(tables, "reviews", output_dir)
    reviews.maintain_complaint_bursts(stream_df, target).awaitTermination()
    return reviews.complaint_bursts(target).read()


def stream_sentiment_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score a stream of unrated texts with a saved classifier."""
    tables = Tables(spark, data_dir)
    stream_df, target = _prepare_backfill(tables, "unrated_texts", output_dir)
    reviews.append_predictions(
        stream_df, get_or_train_model_path(tables, model_path), target
    ).awaitTermination()
    return reviews.predictions(target)


def _prepare_restaurant_lookup(
    tables: Tables, target: StreamTarget
) -> AbstractContextManager[DataFrame]:
    cuisine_lookup = select_restaurants(tables.businesses).select(
        "business_id", "category"
    )
    return laid_out(cuisine_lookup, "business_id", target.partitions)


def _prepare_backfill(
    tables: Tables, table_name: str, output_dir: str | None
) -> tuple[DataFrame, StreamTarget]:
    """Return the table as a stream, and a target with state partitions sized for that table."""
    folder = resolve_output_folder(tables.spark, output_dir)
    target = StreamTarget(
        tables.spark,
        folder,
        partitions=estimate_partition_count(tables.read(table_name)),
    )
    return replay(tables, table_name, folder), target
