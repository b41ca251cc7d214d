"""Build a lexicon of abusive terms and extract toxicity evidence from its matches in a text."""

from __future__ import annotations

import copy
import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aftertaste.llm.arrays import to_list_array, run_offsets
from aftertaste.llm.fuzzy_trie import FuzzyTrie
from aftertaste.llm.tokens import Tokens

# Words that address the reader directly, in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you",
    "your",
    "yourself",
    "dich",
    "dein",
    "tu",
    "toi",
    "vous",
    "eres",
    "usted",
)

# Words that indicate reported speech or discussion of a term, in the same languages.
REPORTING_WORDS = (
    *("said", "says", "wrote", "called", "quote", "quoted", "word", "term", "slur"),
    *("sagte", "nannte", "wort", "dit", "écrit", "mot", "dijo", "llamó", "palabra"),
)

EVIDENCE_FIELDS = ("exact", "misspelled", "aimed", "quoted")

# Window sizes, in words on either side of a term, for context cues and for quotation marks.
_CONTEXT_WORDS = 4
_QUOTATION_WORDS = 20

# Fraction of texts with an abusive term that are toxic, and fraction of words that are terms.
_TERM_PRECISION = 0.9
_TERM_RATE = 0.002

# Default per-edit probability that a word is a misspelling of a term, in the absence of counts.
_PROBABILITY_PER_EDIT = 0.6


def split_words(texts: pa.Array) -> Tokens:
    """Tokenize into lowercase words and quotation marks, keeping masking symbols inside words."""

    def split(raw_words: pa.Array) -> pa.ListArray:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(raw_words), '["“”„«»]', ' " '
        )
        words = pc.split_pattern_regex(normalized, r'[^\p{L}\p{M}\p{N}"*@$!]+')
        return to_list_array(
            pc.utf8_trim(words.flatten(), "*@$!"), words.value_lengths().to_numpy()
        )

    return Tokens.of(texts).refined(split)


def log_odds_of_term(
    toxic_count, clean_count, toxic_rate: float, prior: float = _TERM_RATE
):
    """Return the log-odds that a word is abusive, given its toxic and clean document counts."""
    precision = 1 - (1 - _TERM_PRECISION) * (1 - toxic_rate)
    toxic_evidence = toxic_count * math.log(precision / toxic_rate)
    clean_evidence = clean_count * math.log((1 - toxic_rate) / (1 - precision))
    return toxic_evidence - clean_evidence + math.log(prior / (1 - prior))


def build_fuzzy_trie(terms: Iterable[str]) -> FuzzyTrie:
    """Build a trie that allows one edit for terms of 4-7 characters and two for longer terms."""
    return FuzzyTrie({term: min(len(term) // 4, 2) for term in terms})


class Lexicon:
    """Word toxicity weights from 0 to 1. ``counts`` maps words to (toxic, clean) document counts.

    A word is a term if it is in ``seed_terms`` or its posterior probability is at least 0.5. A
    fuzzy match takes its prior from the matched term's weight, discounted if the term has many
    benign neighbours. The word's own counts then update that prior.
    """

    def __init__(
        self,
        counts: Mapping[str, tuple[int, int]],
        toxic_rate: float,
        seed_terms: Sequence[str],
    ):
        self._toxic_rate = toxic_rate
        self._seed_terms = seed_terms
        self._choose_terms(counts)
        self._spelling_chances = self._rate_neighbours()

    def without_one_text(self, is_toxic: bool) -> Lexicon:
        """Return the leave-one-out lexicon for a training text with the given label."""
        counts = {
            word: (max(toxic - 1, 0), clean) if is_toxic else (toxic, max(clean - 1, 0))
            for word, (toxic, clean) in self._counts.items()
        }
        lexicon = copy.copy(self)
        lexicon._choose_terms(counts)
        return lexicon

    def evidence(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each text's ``words`` count and total match weight per ``EVIDENCE_FIELDS`` entry.

        A match with a negative context score counts only as ``quoted``. Any other is ``exact`` or
        ``misspelled``, and also ``aimed`` if its context score is positive.
        """
        tokens = split_words(texts)
        weights = np.zeros(len(tokens.vocabulary))
        is_term = np.zeros(len(tokens.vocabulary), bool)
        for i, word in enumerate(tokens.vocabulary.to_numpy(zero_copy_only=False)):
            if matches := self._trie.matches(word):
                is_term[i] = word in self.terms
                prior = max(self._spelling_prior(*match) for match in matches)
                weights[i] = (
                    self.terms[word] if is_term[i] else self._weight(word, prior)
                )
        positions = np.flatnonzero((weights > 0)[tokens.ids])
        offsets = run_offsets(tokens.counts)
        text_ids = np.searchsorted(offsets, positions, side="right") - 1
        scores = _context_scores(
            tokens, positions, offsets[text_ids], offsets[text_ids + 1]
        )
        exact = is_term[tokens.ids[positions]]
        unquoted = scores >= 0
        masks = dict(
            zip(
                EVIDENCE_FIELDS,
                (unquoted & exact, unquoted & ~exact, scores > 0, ~unquoted),
            )
        )
        match_weights = weights[tokens.ids[positions]]
        sums = {
            name: np.bincount(text_ids, match_weights * mask, len(texts))
            for name, mask in masks.items()
        }
        return {
            "words": tokens.counts,
            **{name: 1.0 * values for name, values in sums.items()},
        }

    def _choose_terms(self, counts: Mapping[str, tuple[int, int]]) -> None:
        self._counts = counts
        posteriors = {word: self._weight(word, _TERM_RATE) for word in counts}
        self.terms = {
            word: weight for word, weight in posteriors.items() if weight >= 0.5
        }
        self.terms.update(dict.fromkeys(self._seed_terms, 1.0))
        self._trie = build_fuzzy_trie(self.terms)

    def _rate_neighbours(self) -> dict[str, float]:
        """Return the mean excess toxic rate, over the base rate, of each term's fuzzy matches."""
        trie = build_fuzzy_trie(self.terms)
        excess_rates = defaultdict(lambda: [_PROBABILITY_PER_EDIT])
        for word, (toxic, clean) in self._counts.items():
            excess_rate = (toxic / (toxic + clean) - self._toxic_rate) / (
                1 - self._toxic_rate
            )
            for term, edit_distance in trie.matches(word):
                if edit_distance:
                    excess_rates[term].append(excess_rate)
        return {
            term: max(math.fsum(rates) / len(rates), 1e-3)
            for term, rates in excess_rates.items()
        }

    def _spelling_prior(self, term: str, edit_distance: int) -> float:
        edit_probability = self._spelling_chances.get(term, _PROBABILITY_PER_EDIT)
        return self.terms[term] * edit_probability**edit_distance

    def _weight(self, word: str, prior: float) -> float:
        log_odds = log_odds_of_term(
            *self._counts.get(word, (0, 0)), self._toxic_rate, prior
        )
        return (1 + math.tanh(log_odds / 2)) / 2


def _context_scores(
    tokens: Tokens,
    positions: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
) -> np.ndarray:
    """Score each match's context: +1 for direct address, -1 for reported speech, -2 for quotes."""

    def find_positions(words: Sequence[str]) -> np.ndarray:
        is_cue = pc.is_in(tokens.vocabulary, pa.array(words)).to_numpy(
            zero_copy_only=False
        )
        return np.flatnonzero(is_cue[tokens.ids])

    def count_nearby(cues: np.ndarray, before: int, after: int) -> np.ndarray:
        start = np.maximum(positions - before, text_starts)
        end = np.minimum(positions + after + 1, text_ends)
        return np.searchsorted(cues, end) - np.searchsorted(cues, start)

    quotes = find_positions(['"'])
    is_quoted = count_nearby(quotes, len(tokens.ids), 0) % 2 == 1
    is_quoted &= (count_nearby(quotes, _QUOTATION_WORDS, 0) > 0) & (
        count_nearby(quotes, 0, _QUOTATION_WORDS) > 0
    )
    is_addressed = (
        count_nearby(
            find_positions(SECOND_PERSON_WORDS), _CONTEXT_WORDS, _CONTEXT_WORDS
        )
        > 0
    )
    is_reported = (
        count_nearby(find_positions(REPORTING_WORDS), _CONTEXT_WORDS, _CONTEXT_WORDS)
        > 0
    )
    return 1 * is_addressed - 1 * is_reported - 2 * is_quoted
