"""Jobs for lexicon-based sentiment scoring, and for auditing and extending the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aftertaste.functions.ratings import polarity
from aftertaste.models.propagation import propagate_polarity
from aftertaste.operators.joins import reduce_and_join
from aftertaste.operators.lexicon import (
    Lexicon,
    count_entry_usage,
    negation_counts,
    score_reviews,
    score_with_negation,
    star_agreement,
)
from aftertaste.operators.restaurants import select_restaurants
from aftertaste.operators.sizing import repartition_if_small
from aftertaste.operators.words import find_lexicon_candidates
from aftertaste.sources.tables import Tables


def review_lexicon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant review's lexicon match counts, score and star rating polarity."""
    tables = Tables(spark, data_dir)
    scores = reduce_and_join(
        repartition_if_small(tables.reviews),
        select_restaurants(tables.businesses).select("business_id"),
        "business_id",
        lambda reviews, *keep_cols: score_reviews(
            reviews, _load_lexicon(tables), "stars", *keep_cols
        ),
        few_per_key=False,
    )
    return scores.select(
        "review_id",
        "positive_hits",
        "negative_hits",
        "score",
        polarity(col("stars")).alias("rating_polarity"),
    )


def negation_aware_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review with a cleaned lexicon and negation handling ("not fresh" is negative)."""
    tables = Tables(spark, data_dir)
    return score_with_negation(
        repartition_if_small(tables.reviews), _load_lexicon(tables)
    ).drop("copies")


def lexicon_star_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often lexicon sentiment agrees or disagrees with the star rating."""
    tables = Tables(spark, data_dir)
    return star_agreement(repartition_if_small(tables.reviews), _load_lexicon(tables))


def lexicon_word_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the lexicon for duplicates, unused entries and matches in opposite-polarity reviews."""
    tables = Tables(spark, data_dir)
    return count_entry_usage(
        repartition_if_small(tables.reviews), _load_lexicon(tables)
    )


def negated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words negated by "not", which are excluded from the regular word counts."""
    tables = Tables(spark, data_dir)
    return negation_counts(repartition_if_small(tables.reviews), _load_lexicon(tables))


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words missing from the lexicon, with their positive-to-negative likelihood ratio."""
    tables = Tables(spark, data_dir)
    return find_lexicon_candidates(
        tables.reviews, _load_lexicon(tables), tables.stop_words
    )


def lexicon_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the polarity of new words from co-occurrence with lexicon words, ignoring ratings."""
    tables = Tables(spark, data_dir)
    return propagate_polarity(tables.reviews, _load_lexicon(tables), tables.stop_words)


def _load_lexicon(tables: Tables) -> Lexicon:
    return Lexicon.of(tables.positive_words, tables.negative_words)
