"""Normalization and tokenization of review text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    get,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    rtrim,
    split,
    when,
)

WHITESPACE = " \t\n\x0b\f\r"

# Matches "not" and the next word. There is no word boundary, so "cannot stay" matches too.
NEGATED_PHRASE_PATTERN = r"not (\w+)"

# Negation words, spelled as they appear after symbols are stripped.
NEGATORS = ("not", "no", "never", "cannot", "isnt", "wasnt", "dont", "didnt")
_INTENSIFIERS = ("very", "so", "too", "that", "really", "quite")

# These character classes list every character explicitly. Java compiles that to a single table
# lookup, but ranges and \s to a chain of predicates that is many times slower on busy executors.
_WHITESPACE_ESCAPES = r" \t\n\x0B\f\r"
_ALPHANUMERICS = string.ascii_letters + string.digits
WHITESPACE_PATTERN = f"[{_WHITESPACE_ESCAPES}]"
_SYMBOL_PATTERN = f"[^{_ALPHANUMERICS}{_WHITESPACE_ESCAPES}]"
_WORD_PATTERN = f"[{_ALPHANUMERICS}_]+"

# A decimal point, as in a price, is not a sentence boundary.
_SENTENCE_END_PATTERN = r"[.!?;…\n\r](?!(?<=\d\.)\d)"


def strip_symbols(text: Column | str) -> Column:
    """Keep only ASCII letters, digits and whitespace: ``Top-notch!`` becomes ``Topnotch``."""
    return regexp_replace(text, _SYMBOL_PATTERN, "")


def cleaned_length(text: Column | str) -> Column:
    """Count the characters left after :func:`strip_symbols`, each of which is a single byte."""
    return octet_length(strip_symbols(text)).cast("long")


def has_alphanumerics(text: Column | str) -> Column:
    """Check whether the text contains an ASCII letter or digit."""
    return regexp_like(text, lit(f"[{_ALPHANUMERICS}]"))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return regexp_like(text, lit(rf"^{WHITESPACE_PATTERN}*\z"))


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and strip symbols."""
    return strip_symbols(lower(text))


def normalize(text: Column | str, negation: str = NEGATED_PHRASE_PATTERN) -> Column:
    """Normalize the text and remove negated phrases, so "not fresh" never counts as "fresh"."""
    return regexp_replace(normalize_text(text), negation, "")


def pieces(
    text: Column | str, separator: str = " ", negation: str = NEGATED_PHRASE_PATTERN
) -> Column:
    """Split the normalized text on ``separator``, keeping empty tokens."""
    return split(normalize(text, negation), separator)


def words(
    text: Column | str, separator: str = " ", negation: str = NEGATED_PHRASE_PATTERN
) -> Column:
    """Tokenize text for report word counts. By default, tabs and line breaks are not delimiters."""
    return array_remove(pieces(text, separator, negation), "")


def all_words(text: Column | str) -> Column:
    """Tokenize the normalized text on any whitespace, keeping negated phrases."""
    return regexp_extract_all(normalize_text(text), lit(_WORD_PATTERN), 0)


def negated_words(text: Column | str) -> Column:
    """Extract the words that :func:`normalize` removes because they follow "not"."""
    return regexp_extract_all(normalize_text(text), lit(NEGATED_PHRASE_PATTERN), 1)


def follows_negator(tokens: Column | str, position: Column) -> Column:
    """Check whether either of the two tokens before the zero-based ``position`` is a negator."""
    negator_lag1, negator_lag2 = (
        get(tokens, position - lag).isin(*NEGATORS) for lag in (1, 2)
    )
    return coalesce(negator_lag1 | negator_lag2, lit(False))


def words_with_negation(text: Column | str) -> Column:
    """Like :func:`all_words`, but tokenize "not fresh" and "wasn't very fresh" as ``not_fresh``."""
    negation_pattern = (
        rf"\b(?:{'|'.join(NEGATORS)}) (?:(?:{'|'.join(_INTENSIFIERS)}) )?"
    )
    marked_text = regexp_replace(normalize_text(text), negation_pattern, "not_")
    return regexp_extract_all(marked_text, lit(_WORD_PATTERN), 0)


def sentences(text: Column | str) -> Column:
    """Split the text on sentence punctuation and line breaks."""
    return split(text, _SENTENCE_END_PATTERN)


def classifier_tokens(text: Column | str) -> Column:
    """Lowercase the text and split it on each whitespace character, keeping punctuation.

    Matches MLlib's ``Tokenizer`` without depending on the JVM locale or failing on null. Trailing
    empty tokens are dropped, interior ones are kept, and an empty string yields one empty token.
    """
    is_whitespace_only = is_blank(text) & (octet_length(text) > 0)
    tokens = split(rtrim(lower(text), lit(WHITESPACE)), WHITESPACE_PATTERN)
    return when(is_whitespace_only, array().cast("array<string>")).otherwise(tokens)
