"""Test the sharded trigram model against a reference implementation of its smoothing."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from aftertaste.llm.language_model import ModelSettings, fit_language_model
from tests.llm.support import EDGE_CASE_TEXTS, documents, lower_words, random_text

END = None


class ReferenceModel:
    def __init__(self, texts):
        self.counts = Counter()
        for text in texts:
            for history, word in self.steps(text):
                self.counts.update(
                    (*history[i:], word) for i in range(len(history) + 1)
                )
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.tokens = sum(self.counts[word,] for word in self.words)

    @staticmethod
    def steps(text):
        tokens = [END, *lower_words(text), END]
        return [
            (tuple(tokens[max(i - 2, 0) : i]), tokens[i]) for i in range(1, len(tokens))
        ]

    def probability(self, history, word):
        if not history:
            return (self.counts[word,] + 0.5) / (
                self.tokens + 0.5 * (len(self.words) + 1)
            )
        expected_count = self.tokens * math.prod(
            self.counts[token,] / self.tokens for token in history
        )
        prior = 8 * (1 + expected_count) ** 0.75
        lower_order_prob = self.probability(history[1:], word)
        return (self.counts[(*history, word)] + prior * lower_order_prob) / (
            self.counts[history] + prior
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(10)
    phrases = [random_text(rng, 4) for _ in range(40)]
    texts = [
        " ".join([*rng.choices(phrases, k=8), random_text(rng, 5)]) for _ in range(150)
    ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]))
    return [*rows, rows[1], (None, "no id")]


@pytest.fixture(scope="module")
def plain(rows):
    return ReferenceModel(
        text for doc_id, text in rows if doc_id is not None and doc_id % 4
    )


@pytest.fixture(scope="module")
def model(spark, rows):
    settings = ModelSettings(shard_tokens=500, block_bytes=4000)
    return fit_language_model(documents(spark, rows), col("doc_id") % 4 != 0, settings)


def assert_scores_match_reference(reference, actual, rows):
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        steps = reference.steps(dict(rows)[row.doc_id])
        num_known = sum(reference.counts[word,] > 0 for _, word in steps)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(steps),
            num_known,
            reference.tokens,
        )
        unigram_score = sum(
            math.log10(reference.probability((), word)) for _, word in steps
        )
        trigram_score = sum(math.log10(reference.probability(*step)) for step in steps)
        assert row.base_score == pytest.approx(unigram_score, rel=1e-9)
        assert row.score == pytest.approx(trigram_score, abs=0.03 + 0.004 * len(steps))
        assert len(steps) < 1000 or row.score == pytest.approx(
            trigram_score, abs=0.0005 * len(steps)
        )


def test_scores_match_reference_within_quantization_error(model, plain, rows):
    actual = model.score().collect()
    assert model.shards.count > 10 and len(model.shards.smoothing.frequent.keys) > 10
    assert_scores_match_reference(plain, actual, rows)
    held_out = [row for row in actual if not row.trained and row.n_tokens == 38]
    assert sum(row.score for row in held_out) > 0.8 * sum(
        row.base_score for row in held_out
    )


def test_scores_new_documents(spark, model, plain, rows):
    new_rows = [(1, "wholly unknown words"), (2, rows[1][1].upper()), (3, None)]
    assert_scores_match_reference(
        plain, model.score(documents(spark, new_rows)).collect(), new_rows
    )


def test_reference_probabilities_sum_to_one(plain, rows):
    for history, _ in plain.steps(rows[4][1]):
        total = sum(
            plain.probability(history, word) for word in [*plain.words, "unknown"]
        )
        assert total == pytest.approx(1)
