"""Fuzzy lookup of lexicon terms within a bounded edit distance of a word."""

from __future__ import annotations

from collections.abc import Mapping

_MAX_STATES = 50_000


class FuzzyTrie:
    """A trie of terms, intersected with the Levenshtein automaton of each query word.

    After consuming a prefix of the word, the intersection is a set of trie nodes, each with the
    edit distance between that prefix and the node's own. Each such set is a DFA state. States are
    built lazily and kept in a bounded cache, so most words cost one dictionary lookup per
    character, stopping early once no active nodes remain.
    """

    def __init__(self, max_edits_by_term: Mapping[str, int]):
        self._children: list[dict[str, int]] = [{}]
        self._most_edits = [max(max_edits_by_term.values(), default=0)]
        self._terms: dict[int, tuple[str, int]] = {}
        for term, max_edits in max_edits_by_term.items():
            self._terms[self._insert(term, max_edits)] = term, max_edits
        self._forget_states()

    def matches(self, word: str) -> list[tuple[str, int]]:
        """Return (term, distance) for each term within its maximum edit distance of ``word``."""
        state = self._start
        for char in word:
            state = state.steps.get(char) or self._step(state, char)
            if not state.nodes:
                break
        return state.matches

    def _insert(self, term: str, max_edits: int) -> int:
        node = 0
        for char in term:
            if char not in self._children[node]:
                self._children[node][char] = len(self._children)
                self._children.append({})
                self._most_edits.append(max_edits)
            node = self._children[node][char]
            self._most_edits[node] = max(self._most_edits[node], max_edits)
        return node

    def _forget_states(self) -> None:
        self._states: dict[tuple[tuple[int, int], ...], _AutomatonState] = {}
        self._start = self._state([(0, 0)])

    def _step(self, state: _AutomatonState, char: str) -> _AutomatonState:
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        insertions = [(node, edits + 1) for node, edits in state.nodes]
        substitutions = [
            (child, edits + (expected != char))
            for node, edits in state.nodes
            for expected, child in self._children[node].items()
        ]
        state.steps[char] = self._state(insertions + substitutions)
        return state.steps[char]

    def _state(self, stack: list[tuple[int, int]]) -> _AutomatonState:
        """Get or create the state for the given nodes and those reachable through deletions."""
        min_edits: dict[int, int] = {}
        while stack:
            node, edits = stack.pop()
            if edits < min_edits.get(node, self._most_edits[node] + 1):
                min_edits[node] = edits
                stack.extend(
                    (child, edits + 1) for child in self._children[node].values()
                )
        nodes = tuple(sorted(min_edits.items()))
        if nodes not in self._states:
            terms = [
                (*self._terms[node], edits)
                for node, edits in nodes
                if node in self._terms
            ]
            matches = [
                (term, edits) for term, max_edits, edits in terms if edits <= max_edits
            ]
            self._states[nodes] = _AutomatonState(nodes, matches)
        return self._states[nodes]


class _AutomatonState:
    def __init__(
        self, nodes: tuple[tuple[int, int], ...], matches: list[tuple[str, int]]
    ):
        self.nodes = nodes
        self.matches = matches
        self.steps: dict[str, _AutomatonState] = {}
