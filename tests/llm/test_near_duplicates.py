"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from aftertaste.llm.minhash import MinHash
from aftertaste.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    lower_words,
    random_text,
)
from tests.support import assert_rows_equal


def shingles(text):
    tokens = lower_words(text)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_duplicate_groups(rows, threshold_percent):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        if a and 100 * len(a & b) >= threshold_percent * len(a | b):
            min_root, max_root = sorted((roots[id_a], roots[id_b]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles(text)), roots.get(doc_id), roots.get(doc_id) == doc_id)
        for doc_id, text in rows
    ]


def test_groups_match_brute_force(spark):
    rng = random.Random(2)
    base_text = random_text(rng, 150)
    shared_prefix = random_text(rng, 120)
    window_tokens = random_text(rng, 400).split()
    boundary_tokens = [f"w{i}" for i in range(104)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["two words", "Two\twords", "two words more", "É", "é"],
        *[random_text(random.Random(0), 30)] * 150,
        *(apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(120)),
        *(f"{shared_prefix} {random_text(rng, rng.randint(5, 40))}" for _ in range(80)),
        *(" ".join(window_tokens[start : start + 100]) for start in range(0, 300, 6)),
        *(
            " ".join(tokens)
            for tokens in (boundary_tokens, boundary_tokens[:89], boundary_tokens[16:])
        ),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [rows[30], rows[200], (None, base_text)]
    actual = find_near_duplicates(
        documents(spark, rows), MinHash(0.85), block_documents=8
    )
    assert_rows_equal(actual, brute_force_duplicate_groups(rows, 85))


def test_keeps_one_row_per_group_with_exact_duplicate_rows(spark):
    rng = random.Random(5)
    text_a, text_b, text_c, text_d = (random_text(rng, 200) for _ in range(4))
    expected = [
        (1, text_a),
        (3, text_b),
        (3, text_c),
        (4, None),
        (5, text_d),
        *[(None, text_a)] * 2,
    ]
    duplicates = [
        *[(1, text_a, "en")] * 50,
        *[(2, apply_random_edits(rng, text_a, 1))] * 2,
        (3, text_b),
        (4, None),
    ]
    corpus = documents(spark, expected + duplicates)
    deduplicated_df = drop_near_duplicates(corpus)
    assert deduplicated_df.columns == corpus.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimates_correct_for_hash_collisions(spark, bits):
    rng = random.Random(3)
    minhash = MinHash(bits=bits)
    base_texts = [random_text(rng, 200) for _ in range(60)]
    pairs = [
        (text, apply_random_edits(rng, text, rng.choice([2, 20, 150])))
        for text in base_texts
    ]
    rows = [(i, left, right) for i, (left, right) in enumerate(pairs)]
    signatures = documents(spark, rows).select(
        minhash.sketch("text")["signature"].alias("a"),
        minhash.sketch("lang")["signature"].alias("b"),
    )
    actual = signatures.select("a", "b", minhash.estimate("a", "b")).collect()
    errors = []
    for (left, right), (a, b, estimate) in zip(pairs, actual):
        assert len(a) * 64 == minhash.hashes * bits
        assert minhash.estimates(np.array(a), np.array([b]))[0] == pytest.approx(
            estimate
        )
        left, right = shingles(left), shingles(right)
        errors.append(estimate - len(left & right) / len(left | right))
    assert abs(np.mean(errors)) < 0.02 and np.abs(errors).max() < 0.2
