"""Word counts and rankings for review text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    log,
    min_by,
    posexplode,
    posexplode_outer,
    rint,
    sort_array,
    struct,
)

from aftertaste.functions import text
from aftertaste.functions.ratings import (
    NEGATIVE,
    POSITIVE,
    has_polarity,
    polarity,
    is_non_neutral,
)
from aftertaste.operators.joins import reduce_and_join
from aftertaste.operators.keys import deduplicate_reviews, sum_per_key
from aftertaste.operators.lexicon import (
    Lexicon,
    match_polarity_words,
    drop_words,
    lowercase_words,
    match_vocabulary,
    match_words,
)
from aftertaste.operators.ordering import top_per_group
from aftertaste.operators.sizing import use_small_partitions
from aftertaste.operators.term_counts import count_terms_per_business
from aftertaste.workspace import materialize

TOP_WORDS = 20


def build_token_table(reviews: DataFrame) -> DataFrame:
    """Return one row per token of each distinct review, indexed from 0, including empty tokens."""
    deduplicated = deduplicate_reviews(
        reviews.filter(col("text").isNotNull()), "stars", "text"
    )
    return deduplicated.select(
        "review_id",
        posexplode(text.pieces("text")).alias("token_index", "word"),
        polarity(col("stars")).alias("rating_polarity"),
    ).withColumn("token_index", col("token_index").cast("long"))


def explode_occurrences(
    df: DataFrame, words: Column, output_col: str, *keep_cols: Column | str
) -> DataFrame:
    """Explode ``words``, setting ``first_use`` to true once per distinct word in each input row.

    This lets a single aggregation compute both term frequency and document frequency, without
    grouping by input row.
    """
    sorted_words = df.select(*keep_cols, sort_array(words).alias("_words"))
    # An inner explode makes Spark add a non-empty filter that re-evaluates the tokenization.
    tokens = sorted_words.select(
        "*", posexplode_outer("_words").alias("_at", output_col)
    )
    is_first_use = ~get("_words", col("_at") - 1).eqNullSafe(col(output_col))
    flagged = tokens.filter(col("_at").isNotNull()).withColumn(
        "first_use", is_first_use
    )
    return flagged.drop("_words", "_at")


def extract_bigrams(reviews: DataFrame, *keep_cols: str) -> DataFrame:
    """Return each ``(word, next_word)`` bigram in non-neutral reviews, with their ``polarity``."""
    tokenized = reviews.filter(is_non_neutral()).select(
        *keep_cols,
        polarity(col("stars")).alias("polarity"),
        text.words("text").alias("words"),
    )
    tokens = tokenized.select(
        "*", posexplode_outer("words").alias("position", "next_word")
    )
    return tokens.filter(col("position") > 0).select(
        *keep_cols,
        "polarity",
        get("words", col("position") - 1).alias("word"),
        "next_word",
    )


def count_vocabulary(reviews: DataFrame) -> DataFrame:
    """Return ``occurrences`` and ``review_count`` per polarity and word in non-neutral reviews."""
    polarity_col = polarity(col("stars")).alias("polarity")
    tokens = explode_occurrences(
        reviews.filter(is_non_neutral()), text.words("text"), "word", polarity_col
    )
    return tokens.groupBy("polarity", "word").agg(
        count("*").alias("occurrences"), count_if("first_use").alias("review_count")
    )


def count_polarity_words(
    reviews: DataFrame, lexicon: Lexicon, *group_cols: str
) -> DataFrame:
    """Count the ``occurrences`` of each lexicon word in reviews of the same polarity."""
    matches = match_polarity_words(reviews, lexicon, *group_cols)
    return matches.groupBy(*group_cols, "polarity", "word").agg(
        count("*").alias("occurrences")
    )


def count_polarity_words_for_businesses(
    businesses: DataFrame, reviews: DataFrame, lexicon: Lexicon, *group_cols: str
) -> DataFrame:
    """Run :func:`count_polarity_words` on reviews of ``businesses``, grouped by business columns."""
    counts = reduce_and_join(
        reviews.select("business_id", "stars", "text"),
        businesses.select("business_id", *group_cols),
        "business_id",
        lambda df, *keep_cols: count_polarity_words(df, lexicon, *keep_cols),
    )
    return sum_per_key(counts, [*group_cols, "polarity", "word"], ["occurrences"])


def count_polarity_words_deduplicated(
    reviews: DataFrame, lexicon: Lexicon, *group_cols: str
) -> DataFrame:
    """Like :func:`count_polarity_words`, but deduplicate reviews, shuffling only matched words."""
    matches = match_polarity_words(
        reviews, lexicon, "review_id", *group_cols
    ).distinct()
    return matches.groupBy(*group_cols, "polarity", "word").agg(
        count("*").alias("occurrences")
    )


def rank_words(
    counts: DataFrame, group_cols: Sequence[str] = (), k: int = TOP_WORDS
) -> DataFrame:
    """Return the ``k`` most frequent words per group and polarity, breaking ties alphabetically."""
    return top_per_group(
        counts, [*group_cols, "polarity"], [desc("occurrences"), "word"], k, "word_rank"
    )


def top_words_for_polarity(
    counts: DataFrame, target_polarity: str, k: int = TOP_WORDS
) -> DataFrame:
    """Return a polarity's ``k`` most frequent words in the published ``(word, count)`` schema."""
    ordered = counts.filter(col("polarity") == target_polarity).orderBy(
        desc("occurrences"), "word"
    )
    return ordered.limit(k).select("word", col("occurrences").alias("count"))


def top_opinion_targets(
    businesses: DataFrame,
    reviews: DataFrame,
    lexicon: Lexicon,
    stop_words: DataFrame,
    k: int = TOP_WORDS,
) -> DataFrame:
    """Return the ``k`` most frequent opinion targets per polarity in reviews of ``businesses``.

    A target is the word that follows a lexicon word, such as "soup" in "cold soup".
    ``top_word`` is the lexicon word that most often precedes the target.
    """

    def count_phrases(df: DataFrame, *group_cols: str) -> DataFrame:
        bigrams = match_words(
            extract_bigrams(df, *group_cols), lexicon.entries(), ["polarity", "word"]
        )
        bigrams = bigrams.selectExpr(
            *group_cols, "polarity", "word AS opinion", "next_word AS word"
        )
        phrases = drop_words(bigrams, lexicon.lines, lowercase_words(stop_words))
        return phrases.groupBy(*phrases.columns).agg(count("*").alias("uses"))

    business_ids = businesses.select("business_id")
    phrases = reduce_and_join(
        reviews, business_ids, "business_id", count_phrases, few_per_key=False
    )
    targets = (
        sum_per_key(phrases, ["polarity", "opinion", "word"], ["uses"])
        .groupBy("polarity", col("word").alias("subject"))
        .agg(
            F.sum("uses").alias("mentions"),
            min_by("opinion", struct(-col("uses"), "opinion")).alias("top_word"),
        )
    )
    order = [desc("mentions"), "subject"]
    return top_per_group(targets, ["polarity"], order, k, "rank").drop("rank")


def find_lexicon_candidates(
    reviews: DataFrame, lexicon: Lexicon, stop_words: DataFrame, min_reviews: int = 10
) -> DataFrame:
    """Return words missing from the lexicon, with their positive-to-negative likelihood ratio."""
    eligible_reviews = reviews.filter(is_non_neutral() & col("text").isNotNull())
    deduplicated = deduplicate_reviews(eligible_reviews, "stars", "text")
    # Append "" to every review as a sentinel. It is never a real word, so its row holds the totals.
    words_with_sentinel = array_append(array_distinct(text.words("text")), "")
    tokens = deduplicated.select("stars", explode(words_with_sentinel).alias("word"))
    counts = materialize(
        tokens.groupBy("word").agg(
            count_if(has_polarity(POSITIVE)).alias("positive_reviews"),
            count_if(has_polarity(NEGATIVE)).alias("negative_reviews"),
        )
    )
    totals = counts.filter(col("word") == "")

    def smoothed_share(column: str) -> Column:
        return (col(column) + 1) / (totals.select(column).scalar() + 2)

    is_frequent = col("positive_reviews") + col("negative_reviews") >= min_reviews
    frequent_words = counts.filter(is_frequent & (col("word") != ""))
    return drop_words(
        frequent_words, lexicon.lines, lowercase_words(stop_words)
    ).withColumn(
        "positive_ratio",
        smoothed_share("positive_reviews") / smoothed_share("negative_reviews"),
    )


def distinctive_words(
    businesses: DataFrame, reviews: DataFrame, stop_words: DataFrame, k: int = 5
) -> DataFrame:
    """Return each business's top ``k`` words by TF-IDF, treating its reviews as one document."""

    def tokenize(df: DataFrame) -> DataFrame:
        tokens = df.withColumn("word", explode(text.all_words("text")))
        return drop_words(tokens, lowercase_words(stop_words))

    counts = count_terms_per_business(businesses, reviews, tokenize, "occurrences")
    with use_small_partitions(reviews.sparkSession):
        return materialize(_top_by_tf_idf(counts, k))


def _top_by_tf_idf(counts: DataFrame, k: int) -> DataFrame:
    document_count = counts.agg(count_distinct("business_id")).scalar()
    document_frequencies = counts.groupBy("word").agg(count("*").alias("businesses"))
    idf = log((document_count + 1) / (col("businesses") + 1))
    vocabulary = materialize(document_frequencies.select("word", idf.alias("idf")))
    weighted = match_vocabulary(counts, vocabulary).select(
        "business_id",
        "word",
        "occurrences",
        (col("occurrences") * col("idf")).alias("weight"),
    )
    # Round weights to nine decimals to ignore floating-point error, then break ties alphabetically.
    order = [rint(col("weight") * 1e9).desc(), "word"]
    return top_per_group(weighted, ["business_id"], order, k, "word_rank")
