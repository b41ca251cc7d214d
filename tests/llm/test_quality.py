"""Test quality metrics against plain Python and simulate the false rejection bound. All data is synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from aftertaste.llm.quality import (
    _select_stratum_cutoffs,
    drop_low_quality,
    evaluate_quality,
)
from aftertaste.llm.quality_signals import SIGNAL_FIELDS
from aftertaste.workspace import session_settings
from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_text,
    words,
)
from tests.support import assert_rows_equal, get_physical_plan


def base_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    counts = (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, failed, not failed


def test_without_labels_only_the_base_rules_apply(spark):
    rng = random.Random(7)
    vocabulary = ["a", "a", "a", "a", "a", "A", "<b>", "$é", "\n", "\n", "\r\n"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(90))) for _ in range(200)]
    phrase = "1 2 3 4 5 6 7 8 9"
    texts += [
        f"{phrase} {random_text(rng, num_words)} {phrase}" for num_words in (41, 42)
    ] + EDGE_CASE_TEXTS
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    quality_df = evaluate_quality(
        documents(spark, rows), make_df(spark, LABELS_SCHEMA, [])
    )
    assert_rows_equal(
        quality_df.drop("failed_rules"),
        [(doc_id, *base_counts(text)) for doc_id, text in rows],
    )


def test_cutoffs_are_calibrated_per_stratum(spark):
    rng = random.Random(8)
    rows = []
    labels = []
    expected = []
    styles = {
        "plain": str,
        "shouting": str.upper,
        "junk": lambda text: text.replace(" ", "$$$ "),
    }
    for lang, style, count, is_good, is_kept in [
        (None, "plain", 400, 1, True),
        (None, "shouting", 20, 0, False),
        (None, "junk", 20, 0, False),
        (None, "junk", 5, None, False),
        ("loud", "shouting", 400, 1, True),
        ("loud", "junk", 20, 0, False),
        ("rare", "plain", 30, 1, True),
        ("rare", "junk", 20, 0, True),
    ]:
        for _ in range(count):
            labels.append((len(rows), is_good))
            expected.append((len(rows), is_kept))
            rows.append((len(rows), styles[style](random_text(rng, 40)), lang))
    quality_df = evaluate_quality(
        documents(spark, rows), make_df(spark, LABELS_SCHEMA, labels + labels[:9])
    )
    misclassified = set(
        map(tuple, quality_df.select("doc_id", "kept").collect())
    ) - set(expected)
    assert not any(kept for _, kept in misclassified) and len(misclassified) <= 8


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_filtering_uses_one_python_worker_per_task(
    spark, written_plans, broadcast_limit
):
    rng = random.Random(10)
    good_texts = [random_text(rng, 40) for _ in range(200)]
    bad_texts = [random_text(rng, 40).replace(" ", "$$$ ") for _ in range(20)]
    rows = [
        *enumerate([*good_texts, *bad_texts, None, "", "short"]),
        (0, good_texts[0]),
        (None, good_texts[1]),
    ]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(text in good_texts)) for doc_id, text in rows],
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        filtered_df = drop_low_quality(documents(spark, rows), labels_df)
        worker_counts = [
            plan.count("ArrowEvalPython")
            for plan in [*written_plans, get_physical_plan(filtered_df)]
        ]
        expected_df = documents(spark, [row for row in rows if row[1] in good_texts])
        assert_rows_equal(filtered_df, [tuple(row) for row in expected_df.collect()])
    # One pass over the texts calibrates the cutoffs, and a second applies them.
    assert [count for count in worker_counts if count] == [1, 1]


def test_false_rejection_bound_holds_jointly_across_rules():
    rng = np.random.default_rng(9)
    violations = 0
    rejection_rates = []
    rules, steps = np.indices((len(SIGNAL_FIELDS), 500)).reshape(2, -1)
    for _ in range(300):
        # Bad examples in every bin push each rule toward its strictest cutoff.
        good_counts = rng.multinomial(
            600, np.full(500, 1 / 500), len(SIGNAL_FIELDS)
        ).ravel()
        bad_counts = np.full(len(good_counts), 10_000)
        histogram = pa.table(
            {"rule": rules, "step": steps, "good": good_counts, "bad": bad_counts}
        )
        pass_rates = np.minimum(
            (np.array(_select_stratum_cutoffs(histogram, 0.2, 0.05)) + 1) / 500, 1
        )
        rejection_rates.append(1 - pass_rates.prod())
        violations += rejection_rates[-1] > 0.2
    assert violations <= 15 and np.mean(rejection_rates) > 0.1
