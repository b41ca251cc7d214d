"""Streaming jobs over reviews or unrated texts.

None of the jobs uses a watermark: late reviews are always counted and update the published
results. Jobs that deduplicate reviews therefore keep every id they have seen in on-disk state.

Each micro-batch is aggregated per business before the join with restaurants. If that table is too
large to broadcast, pass it through :func:`aftertaste.operators.joins.laid_out` to shuffle it once.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from aftertaste.functions.ratings import NEGATIVE, has_polarity
from aftertaste.models.sentiment import load_classifier
from aftertaste.operators.complaints import (
    BURST_GAP,
    bursts,
    complaint_slots,
    merge_slots,
)
from aftertaste.operators.keys import sum_per_key
from aftertaste.operators.lengths import (
    average_lengths,
    merge_totals,
    restaurant_length_totals,
)
from aftertaste.operators.lexicon import Lexicon
from aftertaste.operators.ratings import daily_totals, merge_daily_totals
from aftertaste.operators.words import count_polarity_words_for_businesses
from aftertaste.sinks.folded_table import FoldedTable
from aftertaste.sinks.reports import Reports
from aftertaste.streaming.runner import StreamTarget
from aftertaste.streaming.state import foreach_deduplicated_batch

_RATING_COLUMNS = ("business_id", "stars", "review_date")
_PREDICTION_COLUMNS = "text_id bigint, business_id string, prediction double"


def maintain_length_report(
    reviews: DataFrame, restaurants: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Upsert ``text_length`` as reviews arrive. The state is three sums per rating and cuisine."""
    totals = FoldedTable(
        target.spark, target.path("length_sums"), merge_totals, average_lengths
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.add(restaurant_length_totals(batch_df, restaurants), batch_id)
        Reports(target.spark, target.folder).text_length.upsert(
            totals.read(), assume_unique=True
        )

    return target.start("text_length", reviews.writeStream.foreachBatch(process_batch))


def maintain_word_rankings(
    reviews: DataFrame, restaurants: DataFrame, lexicon: Lexicon, target: StreamTarget
) -> StreamingQuery:
    """Overwrite both word rankings on each micro-batch. The state is a count per lexicon word."""
    merge_counts = partial(
        sum_per_key, keys=["polarity", "word"], measures=["occurrences"]
    )
    counts = FoldedTable(target.spark, target.path("word_counts"), merge_counts)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts.add(
            count_polarity_words_for_businesses(restaurants, batch_df, lexicon),
            batch_id,
        )
        Reports(target.spark, target.folder).replace_rankings(counts.read())

    return target.start(
        "word_rankings", reviews.writeStream.foreachBatch(process_batch)
    )


def daily_ratings(target: StreamTarget) -> FoldedTable:
    """Return the table written by :func:`maintain_daily_ratings`."""
    return FoldedTable(target.spark, target.path("daily_ratings"), merge_daily_totals)


def maintain_daily_ratings(
    reviews: DataFrame, restaurants: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Count deduplicated positive and negative reviews per cuisine and review date."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_ratings(target).add(daily_totals(restaurants, batch_df), batch_id)

    dated_reviews = reviews.filter(col("review_date").isNotNull())
    writer = foreach_deduplicated_batch(dated_reviews, _RATING_COLUMNS, process_batch)
    return target.start("daily_ratings", writer, large_state=True)


def complaint_bursts(
    target: StreamTarget, gap: timedelta = BURST_GAP, min_reviews: int = 3
) -> FoldedTable:
    """Return the table written by :func:`maintain_complaint_bursts`. ``gap`` must be the same."""
    sessionize = partial(bursts, gap=gap, min_reviews=min_reviews)
    return FoldedTable(
        target.spark, target.path("complaint_slots"), merge_slots, sessionize
    )


def maintain_complaint_bursts(
    reviews: DataFrame, target: StreamTarget, gap: timedelta = BURST_GAP
) -> StreamingQuery:
    """Track bursts of negative reviews per business, each review within ``gap`` of the last.

    Each micro-batch only adds aggregates per business and time slot. These are sessionized into
    bursts at read time, so a late review can extend or merge bursts.
    """
    negative_reviews = reviews.filter(
        has_polarity(NEGATIVE)
        & col("business_id").isNotNull()
        & col("review_date").isNotNull()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        complaint_bursts(target, gap).add(complaint_slots(batch_df, gap), batch_id)

    writer = foreach_deduplicated_batch(
        negative_reviews, _RATING_COLUMNS, process_batch
    )
    return target.start("complaint_bursts", writer, large_state=True)


def predictions(target: StreamTarget) -> DataFrame:
    """Return the rows committed by :func:`append_predictions`."""
    return target.spark.read.schema(_PREDICTION_COLUMNS).parquet(
        target.path("predictions")
    )


def append_predictions(
    texts: DataFrame, model_path: str, target: StreamTarget
) -> StreamingQuery:
    """Score texts with a saved model and append the predictions to a Parquet table exactly once."""
    scored_df = load_classifier(target.spark, model_path).predict(texts)
    writer = scored_df.select(
        "text_id", "business_id", "prediction"
    ).writeStream.format("parquet")
    return target.start(
        "predictions", writer.option("path", target.path("predictions"))
    )
