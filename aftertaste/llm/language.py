"""Word-based language identification with backoff to character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean log frequency of its known character n-grams, using the
longest n-gram length with a match. The predicted language is the one with the highest mean score
over all words in the text (Jauhiainen et al., 2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

from aftertaste.llm.arrays import (
    change_mask,
    run_offsets,
    run_ids,
    concat_ranges,
    run_sums,
    splitmix64,
    rolling_hashes,
)
from aftertaste.llm.tokens import Tokens, hash_strings, make_text_udf, text_slices
from aftertaste.operators.joins import lookup_join
from aftertaste.workspace import temporary_tables

UNDETERMINED = "und"

# A feature missing from a language is assigned this fraction of the minimum feature frequency.
_ABSENT_FEATURE_SMOOTHING = 0.2

# Each task buffers this many word counts before pre-aggregating and emitting them to Spark.
_MAX_BUFFERED_WORDS = 1_000_000


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identifier.

    ``table`` holds the sorted feature hashes and a range of (language, gain) entries for each.
    The gain is the log ratio of the feature's frequency to that of an absent feature.
    """

    languages: tuple[str, ...]
    longest_gram: int
    table: Broadcast

    def identify(self, text: Column | str) -> Column:
        """Return a struct with the predicted ``lang`` of the whole text and a ``score`` in [0, 1].

        The score is the confidence in the top language times the fraction of word-level evidence
        supporting it, so a text that is half in another language scores about 0.5.

        Null texts and texts without letters get 'und' with score 0, as do all texts if the model
        is empty. Ties, such as for an unseen script, resolve to the first language alphabetically.
        """
        return make_text_udf(self._identify, "lang string, score double")(text)

    def _identify(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        tokens = _tokenize_letter_runs(texts)
        labels = pa.array([UNDETERMINED, *self.languages])
        if not self.languages:
            return {
                "lang": labels.take(np.zeros(len(texts), int)),
                "score": np.zeros(len(texts)),
            }
        word_gains = self._word_gains(tokens.vocabulary)
        # Subtract the gain shared by all languages, since it does not discriminate between them.
        word_gains -= word_gains.min(axis=0)
        gains = np.array([tokens.total(lang_gains) for lang_gains in word_gains])
        max_gain = gains.max(axis=0)
        evidence = tokens.total(word_gains.max(axis=0))
        support = np.divide(
            max_gain, evidence, out=np.ones(len(texts)), where=evidence > max_gain
        )
        # Words in a text are not independent, so confidence scales with sqrt(word count).
        logits = (gains - max_gain) / np.sqrt(np.maximum(tokens.counts, 1))
        has_letter = tokens.counts > 0
        return {
            "lang": labels.take(has_letter * (1 + gains.argmax(axis=0))),
            "score": has_letter * support / np.exp(logits).sum(axis=0),
        }

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        """Return a gain matrix with one row per language and one column per word."""
        features, offsets, entry_languages, entry_gains = self.table.value
        gains = np.zeros((len(self.languages), len(words)), np.float32)
        unmatched = np.arange(len(words))
        for length in [0, *range(self.longest_gram, 0, -1)]:
            hashes, counts = _features(words.take(unmatched), length)
            feature_idx = np.searchsorted(features, hashes)
            is_known = features.take(feature_idx, mode="clip") == hashes
            known_counts = run_sums(is_known, counts)
            feature_idx = feature_idx[is_known]
            entry_counts = offsets[feature_idx + 1] - offsets[feature_idx]
            entries = concat_ranges(offsets[feature_idx], entry_counts)
            word_idx = np.repeat(run_ids(known_counts), entry_counts)
            deltas = (entry_gains[entries] / known_counts[word_idx]).astype(np.float32)
            np.add.at(
                gains.ravel(),
                entry_languages[entries] * len(words) + unmatched[word_idx],
                deltas,
            )
            unmatched = unmatched[known_counts == 0]
        return gains


def fit_language_identifier(
    documents: DataFrame,
    max_ngram_length: int = 4,
    min_frequency: float = 1e-6,
    max_entries: int = 10_000_000,
) -> LanguageIdentifier:
    """Fit word and n-gram frequencies on the ``documents`` (text, lang) with a non-null language.

    Each language keeps the features with a relative frequency of at least ``min_frequency``; rarer
    words are scored by backoff. This bounds the model to ``1 / min_frequency`` entries per language
    and feature length, regardless of corpus size. Raises ``ValueError`` if the model exceeds
    ``max_entries``. Input rows are not deduplicated.
    """
    spark = documents.sparkSession
    labelled = documents.select("lang", "text").dropna()
    with temporary_tables(spark) as store:
        words = labelled.mapInArrow(_count_words, "lang string, word string, uses long")
        words = words.groupBy("lang", "word").agg(F.sum("uses").alias("uses"))
        schema = "lang string, feature long, uses long, length int"
        features = words.mapInArrow(partial(_count_features, max_ngram_length), schema)
        features = features.groupBy("lang", "length", "feature").agg(
            F.sum("uses").alias("uses")
        )
        features = store(features)
        totals = store(
            features.groupBy("lang", "length").agg(F.sum("uses").alias("total"))
        )
        frequency = col("uses") / col("total")
        gain = (
            log(frequency / (_ABSENT_FEATURE_SMOOTHING * min_frequency))
            .cast("float")
            .alias("gain")
        )
        frequent = lookup_join(features, totals, ["lang", "length"]).filter(
            frequency >= min_frequency
        )
        frequent = store(frequent.select("feature", "lang", gain))
        if (size := frequent.count()) > max_entries:
            raise ValueError(
                f"The model has {size} entries. Raise min_frequency or max_entries."
            )
        entries = frequent.toArrow().sort_by("feature")
    languages = sorted(entries["lang"].unique().to_pylist())
    hashes = entries["feature"].to_numpy()
    starts = np.flatnonzero(change_mask(hashes))
    lang_ids = pc.index_in(entries["lang"], pa.array(languages, pa.string())).to_numpy()
    table = (
        hashes[starts],
        np.append(starts, len(hashes)),
        lang_ids,
        entries["gain"].to_numpy(),
    )
    return LanguageIdentifier(
        tuple(languages), max_ngram_length, spark.sparkContext.broadcast(table)
    )


def _tokenize_letter_runs(texts: pa.Array) -> Tokens:
    """Tokenize texts into lowercase runs of letters, keeping combining marks after a letter."""

    def split(words: pa.Array) -> pa.ListArray:
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(words).cast(pa.string()), " "
        )
        return pc.split_pattern_regex(padded, r"[^\p{L}\p{M}]\P{L}*")

    return Tokens.of(texts).refined(split)


def _features(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all character n-grams of ``length`` and the n-gram count per word.

    Length 0 hashes the whole word. For lengths above 1, words are padded with a space on each side.
    """
    if length == 0:
        return hash_strings(words).view(np.int64), np.ones(len(words), np.int64)
    padding = " " if length > 1 else ""
    joined = (
        padding + (2 * padding).join(words.to_numpy(zero_copy_only=False)) + padding
    )
    char_hashes = splitmix64(np.frombuffer(joined.encode("utf-32-le"), np.uint32))
    widths = pc.utf8_length(words).to_numpy() + 2 * len(padding)
    counts = np.maximum(widths - length + 1, 0)
    hashes = rolling_hashes(char_hashes, length)[
        concat_ranges(run_offsets(widths)[:-1], counts)
    ]
    return hashes.view(np.int64), counts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.Table] = []
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in text_slices(texts):
                tokens = _tokenize_letter_runs(texts[row_slice])
                words = tokens.vocabulary
                counts = np.bincount(tokens.ids)
                lang = pa.repeat(language, len(words))
                buffer.append(pa.table({"lang": lang, "word": words, "uses": counts}))
        if sum(map(len, buffer)) >= _MAX_BUFFERED_WORDS:
            yield from _sum_by_key(pa.concat_tables(buffer)).to_batches()
            buffer = []
    if buffer:
        yield from _sum_by_key(pa.concat_tables(buffer)).to_batches()


def _count_features(
    longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        for length in range(longest + 1):
            hashes, features_per_word = _features(batch["word"], length)
            word_idx = run_ids(features_per_word)
            lang_ids = languages.indices.take(word_idx)
            counts = batch["uses"].take(word_idx)
            sums = _sum_by_key(
                pa.table({"lang": lang_ids, "feature": hashes, "uses": counts})
            )
            sums = sums.set_column(0, "lang", languages.dictionary.take(sums["lang"]))
            lengths = pa.array(np.full(len(sums), length, np.int32))
            yield from sums.append_column("length", lengths).to_batches()


def _sum_by_key(counts: pa.Table) -> pa.Table:
    """Sum the last column, grouping by all other columns."""
    *keys, measure = counts.column_names
    sums = counts.group_by(keys, use_threads=False).aggregate([(measure, "sum")])
    return sums.select([*keys, f"{measure}_sum"]).rename_columns(counts.column_names)
