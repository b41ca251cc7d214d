"""Text statistics used by the quality filtering rules."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from aftertaste.llm.arrays import (
    change_mask,
    lexicographic_argsort,
    run_offsets,
    run_ids,
    concat_ranges,
    run_sums,
    splitmix64,
    rolling_hashes,
)
from aftertaste.llm.tokens import Tokens, make_text_udf

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# The mean word length at which the long_words signal saturates at 1.
_LONG_WORD_LENGTH = 50

COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Signals range from 0 to 1, and higher is worse. Cutoffs are assigned in the order listed.
SIGNAL_FIELDS = (
    "punctuation",
    "symbols",
    "capitals",
    "repeated_words",
    "duplicate_lines",
    "stutter",
    "digits",
    "short_words",
    "long_words",
)


def compute_quality_signals(text: Column | str, once: bool = False) -> Column:
    """Return a struct of ``COUNT_FIELDS`` and ``SIGNAL_FIELDS`` computed over the full text.

    ``word_chars`` counts the code points in words and ``n_symbols`` those in ``SYMBOLS``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts the words covered by any n-gram of ``REPEAT_WINDOW`` words that occurs more than once.
    All fields are 0 if the text has no words.
    Set ``once`` to stop downstream filters on the selected column from re-evaluating the UDF.
    """
    fields = [
        *(f"{name} long" for name in COUNT_FIELDS),
        *(f"{name} float" for name in SIGNAL_FIELDS),
    ]
    return make_text_udf(_compute_batch_signals, ", ".join(fields), once)(text)


def _compute_batch_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    tokens = Tokens.of(texts)
    n_words = tokens.counts
    n_chars = tokens.total(pc.utf8_length(tokens.vocabulary).to_numpy())
    n_symbols = _count_characters(tokens, SYMBOLS)
    n_repeat_words = _count_repeated_words(tokens)
    n_lines, n_dup_lines = _count_lines(texts)
    is_uppercase = pc.utf8_is_upper(tokens.vocabulary).to_numpy(zero_copy_only=False)
    ratios = {
        "punctuation": (_count_characters(tokens, string.punctuation), n_chars),
        "symbols": (n_symbols, n_chars),
        "capitals": (tokens.total(is_uppercase), n_words),
        "repeated_words": (n_repeat_words, n_words),
        "duplicate_lines": (n_dup_lines, n_lines),
        "stutter": (
            run_sums(~change_mask(tokens.ids, run_ids(n_words)), n_words),
            n_words,
        ),
        "digits": (_count_characters(tokens, string.digits), n_chars),
        "short_words": (n_words, n_chars),
        "long_words": (
            np.minimum(n_chars, _LONG_WORD_LENGTH * n_words),
            _LONG_WORD_LENGTH * n_words,
        ),
    }
    counts = dict(
        zip(COUNT_FIELDS, (n_words, n_chars, n_symbols, n_dup_lines, n_repeat_words))
    )
    signals = {
        name: ratios[name][0] / np.maximum(ratios[name][1], 1) for name in SIGNAL_FIELDS
    }
    return {
        **counts,
        **{name: signal.astype(np.float32) for name, signal in signals.items()},
    }


def _count_characters(tokens: Tokens, charset: str) -> np.ndarray:
    """Count occurrences of the ASCII characters in ``charset`` per text."""
    in_charset = np.zeros(256, bool)
    in_charset[list(charset.encode())] = True
    lengths = pc.binary_length(tokens.vocabulary).to_numpy()
    vocab_bytes = np.frombuffer(
        tokens.vocabulary.buffers()[2] or b"", np.uint8, lengths.sum()
    )
    return tokens.total(run_sums(in_charset[vocab_bytes], lengths))


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines per text, and how many of them duplicate an earlier line."""
    lines = Tokens.of_pieces(pc.split_pattern(texts.fill_null(""), "\n"))
    has_word = ~pc.ascii_is_space(lines.vocabulary).to_numpy(zero_copy_only=False)
    text_ids = run_ids(lines.counts)
    ids = lines.ids[lexicographic_argsort(text_ids, lines.ids)]
    return lines.total(has_word), run_sums(
        has_word[ids] & ~change_mask(text_ids, ids), lines.counts
    )


def _count_repeated_words(tokens: Tokens) -> np.ndarray:
    n_windows = np.maximum(tokens.counts - REPEAT_WINDOW + 1, 0)
    starts = concat_ranges(run_offsets(tokens.counts)[:-1], n_windows)
    word_hashes = splitmix64(np.arange(len(tokens.vocabulary)))[tokens.ids]
    hashes = rolling_hashes(word_hashes, REPEAT_WINDOW)[starts] + run_ids(
        n_windows
    ).astype(np.uint64)
    sorted_hashes = np.sort(hashes)
    is_repeated = pc.is_in(
        pa.array(hashes), pa.array(sorted_hashes[~change_mask(sorted_hashes)])
    )
    repeat_starts = starts[is_repeated.to_numpy(zero_copy_only=False)]
    is_covered = np.zeros(len(word_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return run_sums(is_covered, tokens.counts)
