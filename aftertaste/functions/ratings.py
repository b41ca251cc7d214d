"""Sentiment labels from ratings and scores, and hash-based train/test splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, conv, lit, md5, substring, when

POSITIVE = "positive"
NEGATIVE = "negative"
NEUTRAL = "neutral"
POLARITIES = (POSITIVE, NEGATIVE)

NEUTRAL_STARS = 3
SPLIT_SEED = 1234


def polarity(score: Column, pivot: float = NEUTRAL_STARS) -> Column:
    """Return 'positive' above ``pivot``, 'negative' below it, and null for equal or null scores."""
    return when(score > pivot, POSITIVE).when(score < pivot, NEGATIVE)


def verdict(score: Column, pivot: float = NEUTRAL_STARS) -> Column:
    """Return :func:`polarity` with null replaced by 'neutral'."""
    return polarity(score, pivot).otherwise(NEUTRAL)


def has_polarity(sentiment: str, stars_col: str = "stars") -> Column:
    """Check whether the rating has the given polarity. Supports predicate pushdown."""
    if sentiment not in POLARITIES:
        raise ValueError(f"side must be one of {POLARITIES}, not {sentiment!r}")
    return (
        col(stars_col) > NEUTRAL_STARS
        if sentiment == POSITIVE
        else col(stars_col) < NEUTRAL_STARS
    )


def is_non_neutral(stars_col: str = "stars") -> Column:
    """Check whether the rating is above or below neutral."""
    return col(stars_col) != NEUTRAL_STARS


def label(stars: Column, threshold: float = NEUTRAL_STARS) -> Column:
    """Return the class label, 1 or 0. Unlike in :func:`polarity`, three stars count as positive."""
    return (stars >= threshold).cast("int")


def in_training_split(key: Column | str, seed: int = SPLIT_SEED) -> Column:
    """Check whether the key is in the 50% training split, based only on the key and seed."""
    return _hash_digit(key, seed) < 8


def assign_fold(key: Column | str, folds: int, seed: int = SPLIT_SEED) -> Column:
    """Deterministically assign each key to one of 2, 4, 8 or 16 equally likely folds."""
    if folds not in (2, 4, 8, 16):
        raise ValueError(f"folds must be 2, 4, 8 or 16, not {folds}")
    return _hash_digit(key, seed) % folds


def _hash_digit(key: Column | str, seed: int) -> Column:
    digest = md5(concat(lit(f"{seed}:"), key))
    return conv(substring(digest, 1, 1), 16, 10).cast("int")
