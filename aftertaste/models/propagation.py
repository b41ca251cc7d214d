"""Lexicon expansion by label propagation on the word-review graph, without using star ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    when,
)

from aftertaste.functions import text
from aftertaste.operators.joins import repeated_lookup
from aftertaste.operators.keys import deduplicate_reviews
from aftertaste.operators.lexicon import (
    Lexicon,
    drop_words,
    lowercase_words,
    match_vocabulary,
    match_words,
)
from aftertaste.workspace import iterate, materialize

NEUTRAL_POSITIVITY = 0.5


def propagate_polarity(
    reviews: DataFrame,
    lexicon: Lexicon,
    stop_words: DataFrame,
    iterations: int = 10,
    min_reviews: int = 5,
) -> DataFrame:
    """Estimate ``positivity`` (0 to 1) for unlabelled words in at least ``min_reviews`` reviews.

    Words in exactly one lexicon list are seeds, fixed at 1 or 0. Each iteration scores every review
    as the mean of its distinct words, then every unlabelled word as the mean of its reviews.
    """
    deduplicated = deduplicate_reviews(reviews.filter(col("text").isNotNull()), "text")
    documents = materialize(
        deduplicated.select(
            monotonically_increasing_id().alias("review"),
            array_distinct(text.words("text")).alias("words"),
        )
    )
    edges = documents.select("review", explode("words").alias("word"))
    vocabulary = materialize(_build_vocabulary(edges, lexicon, stop_words, min_reviews))
    unlabelled_words = vocabulary.filter(col("seed").isNull())

    scores = unlabelled_words.select(
        "word_id", lit(NEUTRAL_POSITIVITY).alias("positivity")
    )
    review_words = materialize(_collect_unlabelled_words(edges, vocabulary))
    unlabelled_edges = review_words.select(
        "review", explode("word_ids").alias("word_id")
    )
    with (
        repeated_lookup(unlabelled_edges, ["word_id"], like=scores) as join_scores,
        repeated_lookup(
            review_words, ["review"], like=review_words.drop("word_ids")
        ) as join_sums,
    ):

        def propagate_once(word_scores: DataFrame) -> DataFrame:
            review_sums = _sum_positivity_by_review(join_scores(word_scores))
            return _average_positivity_by_word(join_sums(review_sums))

        scores = iterate(scores, propagate_once, iterations)
    return unlabelled_words.join(scores, "word_id").select(
        "word", "review_count", "positivity"
    )


def _build_vocabulary(
    edges: DataFrame, lexicon: Lexicon, stop_words: DataFrame, min_reviews: int
) -> DataFrame:
    counts = edges.groupBy("word").agg(count("*").alias("review_count"))
    frequent_words = drop_words(
        counts.filter(col("review_count") >= min_reviews), lowercase_words(stop_words)
    )
    seed = when(
        col("in_positive") != col("in_negative"), col("in_positive").cast("double")
    )
    return match_words(frequent_words, lexicon.flags(), how="left").select(
        monotonically_increasing_id().alias("word_id"),
        "word",
        "review_count",
        seed.alias("seed"),
    )


def _collect_unlabelled_words(edges: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Collect each review's unlabelled word IDs and precompute its word count and seed sum."""
    matched_edges = match_vocabulary(
        edges, vocabulary.select("word", "word_id", "seed")
    )
    return matched_edges.groupBy("review").agg(
        collect_list(when(col("seed").isNull(), col("word_id"))).alias("word_ids"),
        count("*").alias("word_count"),
        coalesce(F.sum("seed"), lit(0.0)).alias("seed_sum"),
    )


def _sum_positivity_by_review(edges: DataFrame) -> DataFrame:
    return edges.groupBy("review").agg(F.sum("positivity").alias("free_sum"))


def _average_positivity_by_word(review_words: DataFrame) -> DataFrame:
    edges = review_words.selectExpr(
        "explode(word_ids) AS word_id",
        "(seed_sum + free_sum) / word_count AS review_mean",
    )
    return edges.groupBy("word_id").agg(avg("review_mean").alias("positivity"))
