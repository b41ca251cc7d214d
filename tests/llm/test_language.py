"""Test language identification against a pure-Python reference, using synthetic languages."""

import math
import random
from collections import Counter, defaultdict

import pytest
import regex

from aftertaste.llm.jobs import document_languages, read_table
from aftertaste.llm.language import fit_language_identifier
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne"),
    "bb": ("ka", "Öst", "zu", "ne"),
    "cc": ("жа", "ми"),
}


def letter_words(text):
    return regex.findall(r"\p{L}[\p{L}\p{M}]*", (text or "").lower())


def features(word, n):
    padded = f" {word} " if n > 1 else word
    ngrams = [padded[i : i + n] for i in range(len(padded) - n + 1)]
    return ngrams if n else [word]


def word_gains(counts, word):
    for n in (0, 4, 3, 2, 1):
        freq_tables = {lang: counts[lang, n] for lang in SYLLABLES}
        if known_features := [
            f for f in features(word, n) if any(f in t for t in freq_tables.values())
        ]:
            return {
                lang: sum(
                    math.log(t[f] / t.total() / 2e-7) for f in known_features if f in t
                )
                / len(known_features)
                for lang, t in freq_tables.items()
            }
    return dict.fromkeys(SYLLABLES, 0.0)


def identify(counts, text):
    gains_per_word = [word_gains(counts, word) for word in letter_words(text)]
    if not gains_per_word:
        return "und", 0.0
    totals = {
        lang: sum(gains[lang] - min(gains.values()) for gains in gains_per_word)
        for lang in SYLLABLES
    }
    max_possible_total = sum(
        max(gains.values()) - min(gains.values()) for gains in gains_per_word
    )
    best_lang = max(totals, key=totals.get)
    temperature = math.sqrt(len(gains_per_word))
    share = totals[best_lang] / max_possible_total if max_possible_total else 1
    return best_lang, share / sum(
        math.exp((total - totals[best_lang]) / temperature) for total in totals.values()
    )


def test_backs_off_from_words_to_shorter_ngrams(spark):
    rng = random.Random(5)
    rows = [
        (0, random_text(rng, 20, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for _ in range(9)
    ]
    rows += [(0, None, "aa"), (0, "42 !", "dd"), (0, "unlabelled", None), rows[0]]
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for n in range(5):
            counts[lang, n].update(
                f for w in letter_words(text) for f in features(w, n)
            )
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "12 + 3",
        "\u0301",
        "kane",
        "zuzuzuzuzuzuq",
        "qжq",
        "寿司",
        "KA-lo,mi",
    ]
    texts += [random_text(rng, 3, sum(SYLLABLES.values(), ())) for _ in range(30)]
    identifier = fit_language_identifier(documents(spark, rows))
    actual = (
        documents(spark, enumerate(texts)).select(identifier.identify("text")).collect()
    )
    for text, ((lang, score),) in zip(texts, actual):
        expected_lang, expected_score = identify(counts, text)
        assert (lang, score) == (expected_lang, pytest.approx(expected_score, abs=1e-4))


def test_bilingual_text_score_matches_dominant_language_share(spark):
    rng = random.Random(6)
    rows = [(0, random_text(rng, 2000, SYLLABLES[lang]), lang) for lang in ("aa", "bb")]
    identifier = fit_language_identifier(documents(spark, rows))
    texts = [
        f"{random_text(rng, 1000 - num_foreign, SYLLABLES['aa'])} {random_text(rng, num_foreign, SYLLABLES['bb'])}"
        for num_foreign in (0, 200, 400)
    ]
    actual = (
        documents(spark, enumerate(texts)).select(identifier.identify("text")).collect()
    )
    assert [tuple(prediction) for (prediction,) in actual] == [
        ("aa", pytest.approx(share, abs=0.04)) for share in (1.0, 0.8, 0.6)
    ]


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    predictions = (
        document_languages(spark, sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert (predictions.lang == predictions.lang_pred).mean() > 0.97
