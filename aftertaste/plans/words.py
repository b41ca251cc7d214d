"""Review text analysis: text cleaning, word counts, and sentiment and complaint reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aftertaste.functions import text
from aftertaste.models.aspects import (
    learn_aspect_words,
    split_sentences,
    summarize_aspects,
)
from aftertaste.models.themes import discover_themes
from aftertaste.operators import complaints, words
from aftertaste.operators.keys import deduplicate_reviews
from aftertaste.operators.lexicon import GENERIC_WORDS, Lexicon
from aftertaste.operators.restaurants import join_businesses, select_restaurants
from aftertaste.operators.sizing import repartition_if_small
from aftertaste.sources.tables import Tables


def review_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Preview up to ``rows`` arbitrary reviews with their cleaned text."""
    reviews = Tables(spark, data_dir).reviews.select(
        "review_id", "business_id", "stars", "text"
    )
    return reviews.withColumn("cleaned_text", text.strip_symbols("text")).limit(rows)


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's cleaned and normalized text, as used by the length and word reports."""
    return deduplicate_reviews(Tables(spark, data_dir).reviews, "text").select(
        "review_id",
        text.strip_symbols("text").alias("cleaned_text"),
        text.cleaned_length("text").alias("cleaned_length"),
        text.normalize("text").alias("normalized_text"),
    )


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize restaurant reviews into one row per token, with its position."""
    tables = Tables(spark, data_dir)
    return words.build_token_table(
        join_businesses(tables.reviews, select_restaurants(tables.businesses))
    )


def word_counts_by_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all words in reviews above and below three stars, without filtering by a word list."""
    return words.count_vocabulary(repartition_if_small(Tables(spark, data_dir).reviews))


def top_words_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 sentiment words per cuisine and polarity, excluding generic words."""
    tables = Tables(spark, data_dir)
    restaurants = select_restaurants(tables.businesses)
    lexicon = Lexicon.of(tables.positive_words, tables.negative_words).without(
        GENERIC_WORDS
    )
    counts = words.count_polarity_words_for_businesses(
        restaurants, repartition_if_small(tables.reviews), lexicon, "category"
    )
    return words.rank_words(counts, ["category"])


def business_praise_and_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three positive and top three negative words for each business."""
    tables = Tables(spark, data_dir)
    lexicon = Lexicon.of(tables.positive_words, tables.negative_words).without(
        GENERIC_WORDS
    )
    counts = words.count_polarity_words_deduplicated(
        repartition_if_small(tables.reviews), lexicon, "business_id"
    )
    # Filter out unknown businesses after ranking, when each has at most six rows.
    ranked = words.rank_words(counts, ["business_id"], k=3)
    return ranked.join(tables.businesses, "business_id", "left_semi")


def customer_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent positive and negative opinion targets in restaurant reviews."""
    tables = Tables(spark, data_dir)
    restaurants = select_restaurants(tables.businesses)
    reviews = repartition_if_small(tables.reviews)
    lexicon = Lexicon.of(tables.positive_words, tables.negative_words)
    return words.top_opinion_targets(restaurants, reviews, lexicon, tables.stop_words)


def business_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five review keywords for each business, ranked by TF-IDF."""
    tables = Tables(spark, data_dir)
    return words.distinctive_words(tables.businesses, tables.reviews, tables.stop_words)


def complaint_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of complaint words that co-occur in negative reviews, with their lift."""
    tables = Tables(spark, data_dir)
    lexicon = Lexicon.of(negative=tables.negative_words)
    return complaints.find_complaint_pairs(
        repartition_if_small(tables.reviews), lexicon
    )


def rising_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top ten complaints by year-over-year growth in negative review share."""
    tables = Tables(spark, data_dir)
    lexicon = Lexicon.of(negative=tables.negative_words)
    return complaints.find_growing_complaints(
        repartition_if_small(tables.reviews), lexicon
    )


def review_theme_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover review themes and return each theme's top words and share of reviews."""
    tables = Tables(spark, data_dir)
    return discover_themes(tables.reviews, tables.stop_words)


def aspect_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive and negative mentions per restaurant and aspect, such as food or service."""
    tables = Tables(spark, data_dir)
    reviews = join_businesses(tables.reviews, select_restaurants(tables.businesses))
    lexicon = Lexicon.of(tables.positive_words, tables.negative_words)
    return summarize_aspects(reviews, lexicon, tables.stop_words)


def aspect_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aspect's vocabulary, with supporting evidence for the learned words."""
    tables = Tables(spark, data_dir)
    reviews = join_businesses(tables.reviews, select_restaurants(tables.businesses))
    lexicon = Lexicon.of(tables.positive_words, tables.negative_words)
    return learn_aspect_words(split_sentences(reviews), lexicon, tables.stop_words)
