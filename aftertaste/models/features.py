"""Labelling, train/test splitting and text featurization."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    lower,
    size,
    unwrap_udt,
)

from aftertaste.functions.ratings import SPLIT_SEED, in_training_split, label
from aftertaste.functions.sql_text import is_in
from aftertaste.functions.text import classifier_tokens

HASH_BUCKETS = 2**18

# The stop list is stored with the model and sent to every task, so its size is limited.
MAX_STOP_WORDS = 100_000


def is_labelled() -> Column:
    """Return whether a review has the stars and text required for training and testing."""
    return col("stars").isNotNull() & col("text").isNotNull()


def labelled(reviews: DataFrame) -> DataFrame:
    """Filter to reviews with stars and text, and add the ``label`` column."""
    return reviews.filter(is_labelled()).withColumn("label", label(col("stars")))


def trains(key: str = "review_id", seed: int = SPLIT_SEED) -> Column:
    """Return whether a review is in the training set. A null key falls back to the text."""
    return in_training_split(coalesce(key, "text", lit("")), seed)


def train_test_split(
    df: DataFrame, key: str | None = "review_id", seed: int = SPLIT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into training and test sets.

    Splitting by ``key`` is deterministic and keeps duplicates in the same set. With ``key=None``
    the split is random and depends on the partitioning.
    """
    if key is None:
        training, test = df.randomSplit([0.5, 0.5], seed)
        return training, test
    in_training = (
        trains(key, seed) if "text" in df.columns else in_training_split(key, seed)
    )
    return df.filter(in_training), df.filter(~in_training.eqNullSafe(True))


def stop_list(stop_words: DataFrame) -> tuple[str, ...]:
    """Collect the distinct lower-cased entries of a stop word table."""
    entries = (
        stop_words.select(lower("word").alias("word"))
        .distinct()
        .take(MAX_STOP_WORDS + 1)
    )
    if len(entries) > MAX_STOP_WORDS:
        raise ValueError(
            f"A stop list may have at most {MAX_STOP_WORDS} distinct words"
        )
    return tuple(sorted(entry.word for entry in entries))


@dataclass(frozen=True)
class Featurizer:
    """Tokenizes text, removes stop words and computes hashed term frequencies."""

    stop_words: tuple[str, ...]
    buckets: int = HASH_BUCKETS

    @classmethod
    def with_stop_words(cls, stop_words: DataFrame | None = None) -> Featurizer:
        """Build from a case-insensitive stop word table, defaulting to Spark's English list."""
        if stop_words is None:
            return cls(tuple(StopWordsRemover.loadDefaultStopWords("english")))
        return cls(stop_list(stop_words))

    def drop_stop_words(self, tokens: Column | str) -> Column:
        is_term = expr(f"token -> NOT {is_in('token', self.stop_words)}")
        return call_function("filter", tokens, is_term)

    def terms(self, text: Column | str) -> Column:
        return self.drop_stop_words(classifier_tokens(text))

    def with_term_counts(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Add the sparse vector ``term_counts``. Null text yields an empty vector."""
        hashing_tf = HashingTF(
            inputCol="_terms", outputCol="term_counts", numFeatures=self.buckets
        )
        terms = coalesce(self.terms(text), array().cast("array<string>"))
        return hashing_tf.transform(df.withColumn("_terms", terms)).drop("_terms")


def vector_entries(vector_col: str) -> Column:
    """Return the non-zero entries of a sparse vector as an array of ``(feature, term_count)``."""
    vector_struct = unwrap_udt(vector_col)
    entries = arrays_zip(vector_struct["indices"], vector_struct["values"])
    return entries.cast("array<struct<feature:int,term_count:double>>")


def describe_terms(reviews: DataFrame, featurizer: Featurizer) -> DataFrame:
    """Return each review's token count, term count and space-separated terms."""
    tokens = reviews.select("review_id", classifier_tokens("text").alias("tokens"))
    return tokens.withColumn("kept", featurizer.drop_stop_words("tokens")).select(
        "review_id",
        size("tokens").cast("long").alias("token_count"),
        size("kept").cast("long").alias("term_count"),
        array_join("kept", " ").alias("terms"),
    )
