"""Toxicity scoring that is robust to misspellings and downweights quotations.

Abusive terms are learned from labelled texts. Levenshtein automata match the terms and their
misspellings, and the context of each match distinguishes abuse from quotation. Logistic regression
converts the matches into a score. Scoring runs map-side, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from aftertaste.llm.arrays import change_mask, lexicographic_argsort, run_ids
from aftertaste.llm.tokens import (
    limit_arrow_batch_size,
    hash_strings,
    make_text_udf,
    text_slices,
)
from aftertaste.llm.toxic_terms import (
    EVIDENCE_FIELDS,
    Lexicon,
    build_fuzzy_trie,
    log_odds_of_term,
    split_words,
)
from aftertaste.workspace import temporary_tables

# Prior weights for the intercept, unquoted matches, their density, and misspelled, aimed and quoted
# matches. A weight stays at its prior if the labelled data has no evidence for that feature.
_PRIOR_WEIGHTS = np.array([-4.0, 3.0, 1.5, 0.0, 3.0, 0.5])

_EVIDENCE_SCHEMA = ", ".join(f"{name} double" for name in EVIDENCE_FIELDS)

_MAX_TERM_LENGTH = 40
_SIMILAR_WORDS_PER_TERM = 50

# Approximate number of distinct neighbours a 64-bit bitmap can count before it saturates.
_COUNTABLE_NEIGHBOURS = 48


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray

    def assess(self, text: Column | str) -> Column:
        """Return a struct with the full text's toxicity ``score`` (0 to 1) and evidence fields.

        Null and empty texts get the same score as any text with no matches.
        """
        return make_text_udf(self._assess, f"score double, {_EVIDENCE_SCHEMA}")(text)

    def _assess(self, texts: pa.Array) -> dict[str, np.ndarray]:
        evidence = self.lexicon.evidence(texts)
        score = _sigmoid((_features(evidence) * self.weights).sum(axis=1))
        return {"score": score, **{name: evidence[name] for name in EVIDENCE_FIELDS}}


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = (),
    max_labels: int = 500_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit a toxicity model on ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic as 0/1).

    The model is fitted on at most ``max_labels`` labelled documents, sampled by a hash of their id,
    and learns at most ``max_terms`` terms in addition to the single-word ``seed_terms``.

    Null labels and ids are ignored, and conflicting labels resolve to toxic. Duplicates of a
    toxic text count once towards a term. With no labels, only the seed terms are matched.
    """
    seed_terms = [term.lower() for term in seed_terms]
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    with limit_arrow_batch_size(documents.sparkSession), temporary_tables(
        documents.sparkSession
    ) as store:
        labels = store(sample_labels(store(labels), max_labels))
        toxic_rate = labels.select((count_if("toxic") + 1) / (count("*") + 2)).head()[0]
        training = documents.select("doc_id", "text").join(broadcast(labels), "doc_id")
        counts = _select_candidate_terms(
            store(_count_words_by_label(training)), toxic_rate, seed_terms, max_terms
        )
        lexicon = Lexicon(counts, toxic_rate, seed_terms)
        schema = f"words long, {_EVIDENCE_SCHEMA}, toxic boolean"
        examples = training.mapInArrow(
            partial(_compute_leave_one_out_evidence, lexicon), schema
        )
        examples = examples.groupBy(*examples.columns).count().toArrow()
    examples = examples.sort_by([(name, "ascending") for name in examples.column_names])
    columns = {name: examples[name].to_numpy() for name in examples.column_names}
    return ToxicityModel(
        lexicon,
        _fit_logistic_regression(
            _features(columns), columns["toxic"], columns["count"]
        ),
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns."""
    return documents.filter(model.assess("text")["score"] < threshold)


def sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    """Downsample ``labels`` (one row per doc_id) to at most ``max_labels`` rows.

    All rows are kept if they fit; otherwise the sample is close to the limit. Rows are prefiltered
    map-side by a hash of the id, so the task that applies the limit receives about ``max_labels``
    rows in total rather than that many per partition.
    """
    hash_bucket = pmod(xxhash64("doc_id"), lit(max(labels.count(), 1)))
    return (
        labels.filter(hash_bucket < max_labels)
        .orderBy(hash_bucket, "doc_id")
        .limit(max_labels)
    )


def _count_words_by_label(training: DataFrame) -> DataFrame:
    """Compute each word's document frequency in toxic and clean texts.

    Duplicates of one toxic text would make all its rare words look like terms. The toxic count is
    therefore the number of distinct left or right neighbours in toxic texts, whichever is smaller.
    It falls back to the raw count once the neighbour bitmaps saturate.
    """
    schema = "word string, toxic long, clean long, before long, after long"
    by_word = training.mapInArrow(_count_words, schema).groupBy("word")
    n_neighbours = least(bit_count(bit_or("before")), bit_count(bit_or("after")))
    toxic_count = when(n_neighbours < _COUNTABLE_NEIGHBOURS, n_neighbours).otherwise(
        F.sum("toxic")
    )
    counts = by_word.agg(toxic_count.alias("toxic"), F.sum("clean").alias("clean"))
    return counts.filter((length("word") <= _MAX_TERM_LENGTH) & (col("word") != '"'))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        tokens = split_words(chunk["text"])
        text_ids = run_ids(tokens.counts)
        order = lexicographic_argsort(tokens.ids)
        first_positions = order[change_mask(tokens.ids[order], text_ids[order])]
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[
            text_ids[first_positions]
        ]
        toxic_positions = first_positions[is_toxic]
        vocab_size = len(tokens.vocabulary)
        counts = {
            "word": tokens.vocabulary,
            "toxic": np.bincount(tokens.ids[toxic_positions], minlength=vocab_size),
            "clean": np.bincount(
                tokens.ids[first_positions[~is_toxic]], minlength=vocab_size
            ),
        }
        word_bits = 1 << (hash_strings(tokens.vocabulary) % 64).astype(np.int64)
        for side, offset in (("before", -1), ("after", 1)):
            adjacent = np.clip(toxic_positions + offset, 0, len(text_ids) - 1)
            at_boundary = (adjacent == toxic_positions) | (
                text_ids[adjacent] != text_ids[toxic_positions]
            )
            counts[side] = np.zeros(vocab_size, np.int64)
            neighbour_bits = np.where(at_boundary, 1, word_bits[tokens.ids[adjacent]])
            np.bitwise_or.at(counts[side], tokens.ids[toxic_positions], neighbour_bits)
        yield pa.record_batch(counts)


def _select_candidate_terms(
    counts: DataFrame, toxic_rate: float, seed_terms: Sequence[str], max_terms: int
) -> dict[str, tuple[int, int]]:
    """Collect counts for the most likely terms and their most frequent fuzzy matches."""
    # Subtract one clean text, since a borderline word becomes a term when that text is held out.
    clean_count = greatest(col("clean") - 1, lit(0))
    log_odds = log_odds_of_term(col("toxic"), clean_count, toxic_rate)
    terms = (
        counts.filter(log_odds >= 0)
        .orderBy(log_odds.desc(), "word")
        .limit(max_terms)
        .collect()
    )
    candidates = [*seed_terms, *(term.word for term in terms)]
    trie = build_fuzzy_trie(candidates)

    def flag_matches(words: pa.Array) -> dict[str, np.ndarray]:
        words = words.to_numpy(zero_copy_only=False)
        return {"is_near": np.array([bool(trie.matches(word)) for word in words])}

    matches = counts.filter(
        make_text_udf(flag_matches, "is_near boolean")("word")["is_near"]
    )
    matches = matches.orderBy(desc("clean"), "word").limit(
        _SIMILAR_WORDS_PER_TERM * len(candidates)
    )
    return {word: (toxic, clean) for word, toxic, clean in terms + matches.collect()}


def _compute_leave_one_out_evidence(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute evidence for each training text using a lexicon with that text held out."""
    lexicons = {
        is_toxic: lexicon.without_one_text(is_toxic) for is_toxic in (False, True)
    }
    for batch in batches:
        for is_toxic, held_out_lexicon in lexicons.items():
            texts = batch["text"].filter(pc.equal(batch["toxic"], is_toxic))
            for row_slice in text_slices(texts):
                labels = np.full(row_slice.stop - row_slice.start, is_toxic)
                yield pa.record_batch(
                    {**held_out_lexicon.evidence(texts[row_slice]), "toxic": labels}
                )


def _features(evidence: dict[str, np.ndarray]) -> np.ndarray:
    exact, misspelled, aimed, quoted = (evidence[name] for name in EVIDENCE_FIELDS)
    matches_per_200_words = 200 * (exact + misspelled) / (evidence["words"] + 20)
    log_features = np.log1p(
        [exact + misspelled, matches_per_200_words, misspelled, aimed, quoted]
    )
    return np.vstack([np.ones(log_features.shape[1]), log_features]).T


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit logistic regression with a unit Gaussian prior by damped Newton steps to convergence."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_losses = np.logaddexp(0, log_odds) - is_toxic * log_odds
        return counts @ log_losses + np.sum((weights - _PRIOR_WEIGHTS) ** 2) / 2

    weights = _PRIOR_WEIGHTS
    while True:
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - is_toxic)) + weights - _PRIOR_WEIGHTS
        hessian = features.T * (counts * probs * (1 - probs)) @ features + np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while np.abs(step).max() > 1e-7 and loss(weights - step) >= current_loss:
            step /= 2
        if np.abs(step).max() <= 1e-7:
            return weights
        weights = weights - step
