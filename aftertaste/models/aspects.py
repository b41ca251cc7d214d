"""Sentence-level, aspect-based sentiment analysis of restaurant reviews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_remove,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    lit,
    posexplode,
    signum,
    size,
    sqrt,
    when,
)

from aftertaste.functions import text
from aftertaste.functions.ratings import verdict
from aftertaste.functions.sql_text import is_in, literal
from aftertaste.operators.joins import lookup_join
from aftertaste.operators.keys import deduplicate_reviews, latest_per_key
from aftertaste.operators.lexicon import (
    Lexicon,
    drop_words,
    lowercase_words,
    match_words,
)
from aftertaste.workspace import materialize

Seeds = Mapping[str, Sequence[str]]

# Unambiguous seed words for each aspect. Additional words are learned from the reviews.
ASPECT_SEEDS: Seeds = {
    "food": ("food", "dish", "meal", "flavor", "taste", "portion"),
    "drinks": ("drink", "drinks", "coffee", "wine", "beer"),
    "service": ("service", "staff", "waiter", "waitress", "server"),
    "price": ("price", "prices", "bill", "value"),
    "ambience": ("ambience", "atmosphere", "decor", "music", "room"),
    "waiting": ("wait", "queue", "reservation"),
    "delivery": ("delivery", "takeout"),
    "location": ("location", "parking"),
}

# Thresholds for assigning a word to an aspect: the number of sentences or reviews in which they
# co-occur, and the lift and z-score of that count relative to the count expected by chance.
_MIN_COOCCURRENCES = 5
_MIN_LIFT = 2
_MIN_Z_SCORE = 4


def summarize_aspects(
    reviews: DataFrame,
    lexicon: Lexicon,
    stop_words: DataFrame,
    seeds: Seeds = ASPECT_SEEDS,
) -> DataFrame:
    """Count the total, positive and negative sentences per business and ``aspect``.

    A sentence counts towards every aspect whose words it mentions. It is positive if it has more
    positive than negative words, with negation flipping a word's polarity. ``net_sentiment`` is the
    share of positive sentences minus the share of negative ones, and ``verdict`` is its sign.
    """
    sentences = split_sentences(reviews)
    aspect_words = materialize(
        learn_aspect_words(sentences, lexicon, stop_words, seeds)
    )
    tokens = sentences.select("*", posexplode("words").alias("position", "word"))
    tokens = match_words(tokens, aspect_words.select("word", "aspect"), how="left")
    tokens = match_words(tokens, lexicon.cleaned().flags(), how="left")
    matched_tokens = tokens.filter(
        col("aspect").isNotNull() | col("in_positive").isNotNull()
    )

    # Aspect words such as "wait" or "value" may also be in the lexicon, but only mark the topic.
    polarity = col("in_positive").cast("int") - col("in_negative").cast("int")
    sentiment = (
        when(col("aspect").isNotNull(), 0)
        .when(text.follows_negator("words", col("position")), -polarity)
        .otherwise(polarity)
    )
    mentioned_aspects = [
        when(bool_or(col("aspect") == aspect), aspect) for aspect in seeds
    ]
    scored_sentences = matched_tokens.groupBy(
        "review_id", "sentence", "business_id"
    ).agg(F.sum(sentiment).alias("opinion"), array(*mentioned_aspects).alias("aspects"))
    summary = (
        scored_sentences.select(
            "business_id", "opinion", explode("aspects").alias("aspect")
        )
        .filter(col("aspect").isNotNull())
        .groupBy("business_id", "aspect")
        .agg(
            count("*").alias("sentence_count"),
            count_if(col("opinion") > 0).alias("praising_sentences"),
            count_if(col("opinion") < 0).alias("blaming_sentences"),
            avg(signum("opinion")).alias("net_sentiment"),
        )
    )
    return summary.withColumn("verdict", verdict(col("net_sentiment"), pivot=0))


def split_sentences(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews and return a materialized table of each sentence's ``words``."""
    deduped = deduplicate_reviews(
        reviews.filter(col("text").isNotNull()), "business_id", "text"
    )
    sentences = deduped.select(
        "review_id",
        "business_id",
        posexplode(text.sentences("text")).alias("sentence", "part"),
    )
    tokenized = sentences.filter(col("part") != "").withColumn(
        "words", text.all_words("part")
    )
    return materialize(tokenized.drop("part"))


def learn_aspect_words(
    sentences: DataFrame,
    lexicon: Lexicon,
    stop_words: DataFrame,
    seeds: Seeds = ASPECT_SEEDS,
) -> DataFrame:
    """Return the seed words plus the words that co-occur significantly with an aspect's seeds.

    The result has one row per ``word`` with its ``aspect``. For a learned word, ``evidence`` says
    whether it co-occurs with the seeds in sentences or, as a fallback, in reviews. ``shared`` is
    the co-occurrence count and ``lift`` is its ratio to the count expected by chance. All three
    are null for seed words.
    """
    seed_words = _build_seed_table(sentences.sparkSession, seeds)
    all_words = array_distinct(flatten(collect_list("words"))).alias("words")
    reviews = sentences.groupBy("review_id").agg(all_words)
    contexts = sentences.select("words", lit("sentences").alias("evidence"))
    contexts = contexts.unionByName(
        reviews.select("words", lit("reviews").alias("evidence"))
    )
    counts = materialize(_count_seed_cooccurrences(contexts, seeds))
    shares = counts.withColumn("share", col("shared") / col("units"))
    priors = shares.filter(col("word") == "").selectExpr(
        "evidence", "aspect", "share AS chance"
    )
    frequent = shares.filter(
        (col("word") != "") & (col("shared") >= _MIN_COOCCURRENCES)
    )
    candidates = drop_words(
        frequent, seed_words, lexicon.cleaned().lines, lowercase_words(stop_words)
    )

    share, prior = col("share"), col("chance")
    std_error = sqrt(prior * (1 - prior) / col("units"))
    significant = lookup_join(
        candidates, materialize(priors), ["evidence", "aspect"]
    ).filter((share >= _MIN_LIFT * prior) & (share >= prior + _MIN_Z_SCORE * std_error))
    scored = significant.selectExpr(
        "word", "aspect", "evidence", "shared", "share / chance AS lift"
    )
    learned_words = latest_per_key(scored, ["word"], ["evidence", "shared", "aspect"])
    return learned_words.unionByName(seed_words, allowMissingColumns=True)


def _count_seed_cooccurrences(contexts: DataFrame, seeds: Seeds) -> DataFrame:
    """Count word-aspect co-occurrences in the contexts (sentences or reviews) that contain a seed.

    ``units`` is the number of contexts containing the word, and ``shared`` is the portion assigned
    to each aspect. A context is split across aspects in proportion to the seeds it contains.

    An empty-string sentinel word is added to every context, so its rows hold the totals.
    """
    cases = [
        f"WHEN {is_in('word', words)} THEN {literal(name)}"
        for name, words in seeds.items()
    ]
    is_seed = is_in("word", [word for words in seeds.values() for word in words])
    seed_to_aspect = f"CASE {' '.join(cases)} END"
    aspects = expr(
        f"transform(filter(words, word -> {is_seed}), word -> {seed_to_aspect})"
    )
    with_seeds = contexts.withColumn("_found", aspects).filter(size("_found") > 0)
    weights = [
        1 - size(array_remove("_found", aspect)) / size("_found") for aspect in seeds
    ]
    tokens = with_seeds.select(
        "evidence",
        *[
            weight.cast("decimal(7, 6)").alias(aspect)
            for weight, aspect in zip(weights, seeds)
        ],
        "words",
    ).withColumn("word", explode(array_append(array_distinct("words"), "")))
    aspect_sums = [F.sum(aspect).cast("double").alias(aspect) for aspect in seeds]
    counts = tokens.groupBy("evidence", "word").agg(
        count("*").alias("units"), *aspect_sums
    )
    return counts.unpivot(
        ["evidence", "word", "units"], list(seeds), "aspect", "shared"
    )


def _build_seed_table(spark: SparkSession, seeds: Seeds) -> DataFrame:
    word_to_aspect = {word: aspect for aspect, words in seeds.items() for word in words}
    if len(word_to_aspect) != sum(len(set(words)) for words in seeds.values()):
        raise ValueError("A seed word may belong to one aspect only")
    return spark.createDataFrame(
        pa.table({"word": [*word_to_aspect], "aspect": [*word_to_aspect.values()]})
    )
