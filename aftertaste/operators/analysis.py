"""Compute the length report and word rankings in a single pass over the reviews."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, posexplode_outer, when

from aftertaste.functions import text
from aftertaste.functions.ratings import polarity, is_non_neutral
from aftertaste.operators.joins import reduce_and_join
from aftertaste.operators.keys import sum_per_key
from aftertaste.operators.lengths import (
    LENGTH_KEYS,
    LENGTH_TOTALS,
    average_lengths,
    merge_totals,
)
from aftertaste.operators.lexicon import Lexicon, match_words, is_first_exploded_row
from aftertaste.workspace import materialize


@dataclass(frozen=True)
class Analysis:
    """Mean length by star rating and cuisine, and occurrences by polarity and lexicon word."""

    lengths: DataFrame
    word_counts: DataFrame


def analyze_reviews(
    restaurants: DataFrame, reviews: DataFrame, lexicon: Lexicon
) -> Analysis:
    """Scan the reviews once and materialize a small aggregate shared by all three reports.

    It has at most one row per star rating, cuisine and lexicon word. No text is shuffled or cached.
    """
    partial_totals = reduce_and_join(
        reviews.select("business_id", "stars", "text"),
        restaurants.select("business_id", "category"),
        "business_id",
        lambda df, *group_cols: _aggregate_counts(df, lexicon, *group_cols),
    )
    keys = [*LENGTH_KEYS, "polarity", "word"]
    totals = materialize(
        sum_per_key(partial_totals, keys, ["occurrences", *LENGTH_TOTALS])
    )
    lexicon_totals = totals.filter(col("word").isNotNull())
    word_counts = sum_per_key(lexicon_totals, ["polarity", "word"], ["occurrences"])
    return Analysis(average_lengths(merge_totals(totals)), word_counts)


def _aggregate_counts(
    reviews: DataFrame, lexicon: Lexicon, *group_cols: str
) -> DataFrame:
    review_features = reviews.select(
        *group_cols,
        col("stars").alias("review_star"),
        polarity(col("stars")).alias("polarity"),
        text.cleaned_length("text").alias("length"),
        when(is_non_neutral(), text.words("text")).alias("words"),
    )
    tokens = review_features.select(
        "*", posexplode_outer("words").alias("position", "word")
    )
    matched = match_words(
        tokens.drop("words"), lexicon.entries(), ["polarity", "word"], "left"
    )
    in_lexicon = col("entry_count").isNotNull()
    first_row_length = when(is_first_exploded_row(), col("length"))
    return (
        matched.filter(is_first_exploded_row() | in_lexicon)
        .groupBy(
            *group_cols,
            "review_star",
            "polarity",
            when(in_lexicon, col("word")).alias("word"),
        )
        .agg(
            count("*").alias("occurrences"),
            count_if(is_first_exploded_row()).alias("review_count"),
            count(first_row_length).alias("text_count"),
            F.sum(first_row_length).alias("length_sum"),
        )
    )
