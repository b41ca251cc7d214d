"""Complaint patterns in negative reviews: co-occurrence, year-over-year growth and bursts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sort_array,
    when,
    window,
    year,
)

from aftertaste.functions import text
from aftertaste.functions.ratings import NEGATIVE, has_polarity
from aftertaste.operators.joins import lookup_join
from aftertaste.operators.lexicon import Lexicon, match_words, is_first_exploded_row
from aftertaste.operators.ordering import top_per_group
from aftertaste.operators.pairs import explode_pairs
from aftertaste.workspace import materialize

BURST_GAP = timedelta(hours=72)


def complaints_per_review(
    reviews: DataFrame, lexicon: Lexicon, *keep_cols: str
) -> DataFrame:
    """Return the sorted, distinct negative words (possibly none) of each negative review with text.

    Collecting a set also deduplicates reviews, and the set's size is bounded by the lexicon.
    """
    negative_reviews = reviews.filter(has_polarity(NEGATIVE) & col("text").isNotNull())
    tokens = negative_reviews.select(
        "review_id",
        *keep_cols,
        posexplode_outer(text.words("text")).alias("position", "word"),
    )
    flagged = match_words(tokens, lexicon.flags(), how="left")
    complaints = sort_array(collect_set(when(col("in_negative"), col("word"))))
    relevant_tokens = flagged.filter(is_first_exploded_row() | col("in_negative"))
    return relevant_tokens.groupBy("review_id", *keep_cols).agg(
        complaints.alias("complaints")
    )


def find_complaint_pairs(
    reviews: DataFrame, lexicon: Lexicon, min_reviews: int = 5
) -> DataFrame:
    """Return complaint pairs that co-occur in at least ``min_reviews`` negative reviews, with their
    ``lift``: the ratio of observed co-occurrences to those expected under independence.
    """
    baskets = materialize(
        complaints_per_review(reviews, lexicon)
        .groupBy("complaints")
        .agg(count("*").alias("reviews"))
        .withColumn("basket", monotonically_increasing_id())
    )
    items = baskets.select("basket", "reviews", explode("complaints").alias("word"))
    support = items.groupBy("word").agg(F.sum("reviews").alias("reviews"))
    # Apriori pruning: a word below the minimum support cannot be part of a frequent pair.
    support = materialize(support.filter(col("reviews") >= min_reviews))
    frequent_items = match_words(items, support.select("word")).groupBy(
        "basket", "reviews"
    )
    frequent_items = frequent_items.agg(
        sort_array(collect_list("word")).alias("complaints")
    )
    pairs = (
        explode_pairs(frequent_items, "complaints", "word_a", "word_b")
        .groupBy("word_a", "word_b")
        .agg(F.sum("reviews").alias("review_count"))
        .filter(col("review_count") >= min_reviews)
    )
    pairs = match_words(pairs, support.toDF("word_a", "reviews_a"), ["word_a"])
    pairs = match_words(pairs, support.toDF("word_b", "reviews_b"), ["word_b"])
    expected = (
        col("reviews_a") / baskets.agg(F.sum("reviews")).scalar() * col("reviews_b")
    )
    lift = col("review_count") / expected
    return pairs.select("word_a", "word_b", "review_count", lift.alias("lift"))


def find_growing_complaints(
    reviews: DataFrame, lexicon: Lexicon, k: int = 10
) -> DataFrame:
    """Return each year's top ``k`` complaints by year-over-year gain in negative review share."""
    dated_reviews = reviews.filter(col("review_date").isNotNull())
    dated_reviews = dated_reviews.withColumn("review_year", year("review_date"))
    # Append an empty string, never a real token, to each review so its count is the yearly total.
    mentions = complaints_per_review(dated_reviews, lexicon, "review_year").select(
        "review_year", explode(array_append("complaints", "")).alias("word")
    )
    counts = materialize(
        mentions.groupBy("review_year", "word").agg(count("*").alias("now"))
    )
    prev_year_window = (
        Window.partitionBy("word").orderBy("review_year").rangeBetween(-1, -1)
    )
    counts = counts.withColumn(
        "before", coalesce(F.sum("now").over(prev_year_window), lit(0))
    )
    yearly_totals = counts.filter((col("word") == "") & (col("before") > 0)).select(
        "review_year", col("now").alias("all_now"), col("before").alias("all_before")
    )
    # Within a year the differences have a common denominator, so ranking by numerator is exact.
    growth = _multiply_counts("now", "all_before") - _multiply_counts(
        "before", "all_now"
    )
    with_totals = lookup_join(
        counts.filter(col("word") != ""), yearly_totals, ["review_year"]
    )
    growing = with_totals.withColumn("growth", growth).filter(col("growth") > 0)
    ranked = top_per_group(
        growing, ["review_year"], [desc("growth"), "word"], k, "word_rank"
    )
    return ranked.select(
        "review_year",
        "word",
        (col("now") / col("all_now")).alias("year_share"),
        (col("before") / col("all_before")).alias("previous_share"),
        "word_rank",
    )


def complaint_slots(
    negative_reviews: DataFrame, gap: timedelta = BURST_GAP
) -> DataFrame:
    """Aggregate each business's reviews into tumbling windows (slots) of length ``gap``.

    Reviews in one slot are never more than ``gap`` apart, so they belong to the same session and
    sessions can be derived from the aggregates alone. The number of rows per business is bounded
    by the number of slots, regardless of review volume.
    """
    slot = window("review_date", f"{gap // timedelta(microseconds=1)} microseconds")
    review_slots = negative_reviews.select(
        "business_id",
        slot["start"].alias("slot"),
        col("review_date").alias("first_date"),
        col("review_date").alias("last_date"),
        lit(1).alias("review_count"),
        col("stars").alias("star_sum"),
    )
    return merge_slots(review_slots)


def merge_slots(slots: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per business and slot."""
    return slots.groupBy("business_id", "slot").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("review_count").alias("review_count"),
        F.sum("star_sum").alias("star_sum"),
    )


def bursts(
    slots: DataFrame, gap: timedelta = BURST_GAP, min_reviews: int = 3
) -> DataFrame:
    """Sessionize :func:`complaint_slots` and keep sessions with at least ``min_reviews`` reviews.

    A new session starts when consecutive reviews are more than ``gap`` apart.
    """
    business_window = Window.partitionBy("business_id").orderBy("first_date")
    time_since_previous = col("first_date") - lag("last_date").over(business_window)
    flagged = slots.withColumn("after_pause", time_since_previous > lit(gap))
    sessions = (
        flagged.withColumn("run", count_if("after_pause").over(business_window))
        .groupBy("business_id", "run")
        .agg(
            F.min("first_date").alias("burst_start"),
            F.max("last_date").alias("burst_end"),
            F.sum("review_count").alias("review_count"),
            (F.sum("star_sum") / F.sum("review_count")).alias("average_stars"),
        )
    )
    return sessions.filter(col("review_count") >= min_reviews).drop("run")


def _multiply_counts(left: str, right: str) -> Column:
    """Multiply two counts as decimals to avoid 64-bit overflow."""
    return col(left).cast("decimal(18,0)") * col(right).cast("decimal(18,0)")
