"""Sentiment lexicons and lexicon-based review scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_replace,
    when,
)

from aftertaste.functions import text
from aftertaste.functions.ratings import (
    NEGATIVE,
    POSITIVE,
    has_polarity,
    polarity,
    is_non_neutral,
    verdict,
)
from aftertaste.functions.sql_text import is_in, literal
from aftertaste.operators.joins import lookup_join
from aftertaste.operators.sizing import FIXED_TABLE_BYTES, vocabulary_broadcast_limit

# Words that express sentiment without describing a specific aspect. Excluded from the rankings.
GENERIC_WORDS: Mapping[str, Sequence[str]] = {
    POSITIVE: (
        "great",
        "amazing",
        "love",
        "best",
        "awesome",
        "excellent",
        "good",
        "favorite",
        "loved",
        "perfect",
        "gem",
        "perfectly",
        "wonderful",
        "happy",
        "enjoyed",
        "nice",
        "well",
        "super",
        "like",
        "better",
        "decent",
        "fine",
        "pretty",
        "enough",
        "excited",
        "impressed",
        "ready",
        "fantastic",
        "glad",
        "right",
        "fabulous",
    ),
    NEGATIVE: (
        "bad",
        "disappointed",
        "unfortunately",
        "disappointing",
        "horrible",
        "lacking",
        "terrible",
        "sorry",
        "disappoint",
    ),
}


@dataclass(frozen=True)
class Lexicon:
    """Sentiment word lists stored as ``(polarity, word)`` rows, including duplicates."""

    lines: DataFrame

    @classmethod
    def of(
        cls, positive: DataFrame | None = None, negative: DataFrame | None = None
    ) -> Lexicon:
        """Build a lexicon from one or both word lists, each a DataFrame with a ``word`` column."""
        word_lists = [
            words_df.select(lit(label).alias("polarity"), "word")
            for label, words_df in ((POSITIVE, positive), (NEGATIVE, negative))
            if words_df is not None
        ]
        if not word_lists:
            raise ValueError("A lexicon needs at least one word list")
        return cls(reduce(DataFrame.unionByName, word_lists))

    def without(self, excluded: Mapping[str, Sequence[str]]) -> Lexicon:
        """Remove the excluded words, each only from the polarity it is listed under."""
        filtered = self.lines
        for label, words in excluded.items():
            filtered = filtered.filter(
                f"polarity <> {literal(label)} OR NOT {is_in('word', words)}"
            )
        return Lexicon(filtered)

    def cleaned(self) -> Lexicon:
        """Normalize entries the same way as review text, so that ``Spot-on`` can match."""
        word = regexp_replace(text.normalize_text("word"), text.WHITESPACE_PATTERN, "")
        return Lexicon(self.lines.withColumn("word", word))

    def entries(self) -> DataFrame:
        """Return one row per ``polarity`` and ``word``, with its row count as ``entry_count``."""
        return self.lines.groupBy("polarity", "word").agg(
            count("*").alias("entry_count")
        )

    def flags(self) -> DataFrame:
        """Return one row per ``word``, with ``in_positive`` and ``in_negative`` flags."""
        return self.lines.groupBy("word").agg(
            bool_or(col("polarity") == POSITIVE).alias("in_positive"),
            bool_or(col("polarity") == NEGATIVE).alias("in_negative"),
        )


def match_words(
    tokens: DataFrame,
    word_table: DataFrame,
    on: Sequence[str] = ("word",),
    how: str = "inner",
) -> DataFrame:
    """Join tokens to a word list that has one row per join key."""
    return lookup_join(tokens, word_table, on, how, FIXED_TABLE_BYTES)


def match_vocabulary(
    tokens: DataFrame, vocabulary: DataFrame, on: str = "word"
) -> DataFrame:
    """Join tokens to a materialized vocabulary with one row per word, dropping unmatched tokens."""
    return lookup_join(
        tokens,
        vocabulary,
        [on],
        "inner",
        vocabulary_broadcast_limit(tokens.sparkSession),
    )


def drop_words(tokens: DataFrame, *word_lists: DataFrame) -> DataFrame:
    """Drop tokens whose ``word`` appears in any of the word lists."""
    excluded = reduce(
        DataFrame.union, [df.select("word") for df in word_lists]
    ).distinct()
    flagged = match_words(tokens, excluded.withColumn("_listed", lit(True)), how="left")
    return flagged.filter(col("_listed").isNull()).drop("_listed")


def lowercase_words(word_list: DataFrame) -> DataFrame:
    """Lowercase a word list, such as the stop words, for case-insensitive matching."""
    return word_list.select(lower("word").alias("word"))


def match_polarity_words(
    reviews: DataFrame, lexicon: Lexicon, *keep_cols: str
) -> DataFrame:
    """Return each occurrence of a positive word above three stars or a negative word below."""
    tokens = reviews.filter(is_non_neutral()).select(
        *keep_cols,
        polarity(col("stars")).alias("polarity"),
        posexplode(text.words("text")).alias("position", "word"),
    )
    return match_words(
        tokens, lexicon.entries().drop("entry_count"), ["polarity", "word"]
    )


def score_reviews(reviews: DataFrame, lexicon: Lexicon, *keep_cols: str) -> DataFrame:
    """Return one row per review with ``positive_hits``, ``negative_hits`` and their difference,
    ``score``. ``copies`` is the number of times the review appears in the input.
    """
    hits = _find_lexicon_hits(reviews, text.words("text"), lexicon, keep_cols)
    hit_exprs = {
        "positive_hits": _flag_to_int("in_positive"),
        "negative_hits": _flag_to_int("in_negative"),
    }
    return _aggregate_per_review(hits, keep_cols, hit_exprs)


def score_with_negation(
    reviews: DataFrame, lexicon: Lexicon, *keep_cols: str
) -> DataFrame:
    """Like :func:`score_reviews`, but normalize the lexicon, tokenize on all whitespace, and flip
    the polarity of hits shortly after a negator. ``negated_hits`` counts the flipped hits.
    """
    hits = _find_lexicon_hits(
        reviews, text.all_words("text"), lexicon.cleaned(), keep_cols
    )
    hits = hits.withColumn("negated", text.follows_negator("words", col("position")))
    negated = col("negated")
    pos_hit = _flag_to_int("in_positive")
    neg_hit = _flag_to_int("in_negative")
    hit_exprs = {
        "positive_hits": when(negated, neg_hit).otherwise(pos_hit),
        "negative_hits": when(negated, pos_hit).otherwise(neg_hit),
        "negated_hits": when(negated, pos_hit + neg_hit).otherwise(0),
    }
    return _aggregate_per_review(hits, keep_cols, hit_exprs)


def star_agreement(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Cross-tabulate star-based and lexicon-based sentiment, counting each review once."""
    valid_reviews = reviews.filter(col("stars").isNotNull() & col("text").isNotNull())
    crosstab = (
        score_reviews(valid_reviews, lexicon, "stars")
        .groupBy(
            verdict(col("stars")).alias("star_verdict"),
            verdict(col("score"), pivot=0).alias("word_verdict"),
        )
        .agg(count("*").alias("review_count"))
    )
    star_verdict_total = F.sum("review_count").over(Window.partitionBy("star_verdict"))
    return crosstab.withColumn(
        "verdict_share", col("review_count") / star_verdict_total
    )


def count_entry_usage(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count each entry's uses in positive, negative and other reviews, keeping unused entries."""
    tokens = reviews.select("stars", explode(text.words("text")).alias("word"))
    usage_counts = (
        match_words(tokens, lexicon.flags())
        .groupBy("word")
        .agg(
            count_if(has_polarity(POSITIVE)).alias("uses_above"),
            count_if(has_polarity(NEGATIVE)).alias("uses_below"),
            count_if(polarity(col("stars")).isNull()).alias("uses_other"),
        )
    )
    entry_usage = lexicon.entries().join(usage_counts, "word", "left").fillna(0)
    return entry_usage.select(
        "polarity", "word", "entry_count", *usage_counts.columns[1:]
    )


def negation_counts(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the count, average stars and lexicon flags of each word that follows "not"."""
    negated = reviews.select("stars", explode(text.negated_words("text")).alias("word"))
    counts = negated.groupBy("word").agg(
        count("*").alias("occurrences"), avg("stars").alias("average_stars")
    )
    return match_words(counts, lexicon.flags(), how="left").fillna(False)


def is_first_exploded_row(position_col: str = "position") -> Column:
    """Return a predicate that matches exactly one ``posexplode_outer`` row per input row."""
    return coalesce(position_col, lit(0)) == 0


def _find_lexicon_hits(
    reviews: DataFrame, words: Column, lexicon: Lexicon, keep_cols: Sequence[str]
) -> DataFrame:
    """Return each review row's lexicon matches, plus its first token so no review is dropped."""
    tokenized = reviews.select("review_id", *keep_cols, words.alias("words"))
    tokens = tokenized.select("*", posexplode_outer("words").alias("position", "word"))
    flagged = match_words(tokens, lexicon.flags(), how="left")
    return flagged.filter(is_first_exploded_row() | col("in_positive").isNotNull())


def _flag_to_int(flag_col: str) -> Column:
    return when(col(flag_col), 1).otherwise(0)


def _aggregate_per_review(
    hits: DataFrame, keep_cols: Sequence[str], hit_exprs: Mapping[str, Column]
) -> DataFrame:
    # Duplicates have identical hit counts, so dividing by the copy count counts each review once.
    # Deduplicating first would shuffle the full text instead of a few numbers.
    copy_count = count_if(is_first_exploded_row())
    agg_exprs = [
        (F.sum(expr) / copy_count).cast("long").alias(name)
        for name, expr in hit_exprs.items()
    ]
    scored = hits.groupBy("review_id", *keep_cols).agg(
        *agg_exprs, copy_count.alias("copies")
    )
    return scored.withColumn("score", col("positive_hits") - col("negative_hits"))
