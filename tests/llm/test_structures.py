"""The structures that tasks work with, against plain Python."""

import math
from bisect import bisect_left
from fractions import Fraction

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from aftertaste.llm.arrays import lexicographic_argsort, pack, unpack
from aftertaste.llm.binomial import binomial_lower_cutoff
from aftertaste.llm.elias_fano import EliasFano, TrieLevel
from aftertaste.llm.fuzzy_trie import FuzzyTrie
from aftertaste.llm.tokens import Tokens, text_slices
from tests.llm.support import words

NUMBERS = st.one_of(st.integers(0, 20), st.integers(0, 2**40), st.integers(0, 2**62))
TEXTS = st.lists(
    st.none() | st.text("aB é\t\n\x0b\x1c\xa0\x00", max_size=12), min_size=1
)
SHORT_WORDS = st.text("abcé", max_size=6)

no_deadline = settings(deadline=None)


@no_deadline
@given(TEXTS)
def test_tokens_are_the_words_of_each_text(texts):
    batch = pa.array(texts, pa.string())
    found = []
    for rows in text_slices(batch, 10):
        tokens = Tokens.of(batch[rows])
        flat = iter(tokens.vocabulary.take(tokens.ids).to_pylist())
        found += [[next(flat) for _ in range(count)] for count in tokens.counts]
    assert found == [words(text) for text in texts]


@no_deadline
@given(st.lists(st.tuples(NUMBERS, NUMBERS)))
def test_rows_are_ordered_and_survive_packing(rows):
    columns = np.array(rows, np.int64).reshape(-1, 2).T
    assert lexicographic_argsort(*columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )
    assert unpack(pack(*columns)).tolist() == columns.tolist()


@no_deadline
@given(st.lists(NUMBERS, min_size=1).map(sorted), st.lists(NUMBERS))
def test_elias_fano_finds_values_and_successors(values, others):
    sequence = EliasFano(EliasFano.encode(np.array(values)))
    targets = [*values, *others, *(value + 1 for value in values)]
    assert sequence.at(np.arange(len(values))).tolist() == values
    expected = [bisect_left(values, target) for target in targets]
    assert sequence.successor(np.array(targets)).tolist() == expected


def test_elias_fano_needs_two_bits_beyond_the_mean_gap():
    values = np.sort(np.random.default_rng(0).integers(0, 100_000 * 64, 100_000))
    assert 8 * len(EliasFano.encode(values)) / len(values) < 8.01


@no_deadline
@given(st.sets(st.tuples(st.integers(0, 4), st.integers(0, 9))).map(sorted))
def test_a_trie_level_finds_children_under_their_own_parent_only(children):
    level = TrieLevel(*TrieLevel.encode(*np.array(children, int).reshape(-1, 2).T, 5))
    asked = [(parent, word) for parent in range(-1, 5) for word in range(30)]
    expected = [children.index(pair) if pair in children else -1 for pair in asked]
    assert level.find(*np.array(asked).T).tolist() == expected


def edit_distance(one, other):
    row = list(range(len(other) + 1))
    for letter in one:
        above, row = row, [row[0] + 1]
        for at, expected in enumerate(other):
            row.append(
                min(above[at] + (letter != expected), above[at + 1] + 1, row[at] + 1)
            )
    return row[-1]


@no_deadline
@given(st.dictionaries(SHORT_WORDS, st.integers(0, 2)), st.lists(SHORT_WORDS))
def test_the_automaton_finds_every_term_within_its_edits(allowed, asked):
    trie = FuzzyTrie(allowed)
    for word in asked:
        distances = [(term, edit_distance(word, term)) for term in sorted(allowed)]
        expected = [
            (term, edits) for term, edits in distances if edits <= allowed[term]
        ]
        assert sorted(trie.matches(word)) == expected


@no_deadline
@given(
    st.integers(0, 300),
    st.sampled_from([0.01, 0.05, 0.9]),
    st.sampled_from([3e-6, 0.0125]),
)
def test_the_binomial_bound_is_exact(trials, rate, chance):
    def fewer_than(count):
        p = Fraction(str(rate))
        return sum(
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(count)
        )

    count = binomial_lower_cutoff(trials, rate, chance)
    assert fewer_than(count) <= chance < fewer_than(count + 1)
