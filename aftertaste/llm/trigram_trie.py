"""One shard of the trigram model: a reverse trie keyed by a word, then its two preceding words.

Probabilities are smoothed with Dirichlet priors (MacKay and Peto, 1995):

    p(w | context) = (count(context, w) + prior * p(w | shorter context)) / (count(context) + prior)

The count of a two-word context is in a different shard from its trigrams. Its backoff factor
``prior / (count + prior)`` is therefore applied one word earlier, where that bigram is already
looked up. This leaves the probability of the full text unchanged (Heafield et al., 2012), and means
that scoring a word only needs the shard of the bigram that ends with it.
"""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs

from aftertaste.llm.arrays import change_mask, lexicographic_argsort, splitmix64
from aftertaste.llm.elias_fano import TrieLevel

# Weights are quantized to one byte. The last code marks the few frequent n-grams that are stored
# unquantized, because their quantization error could accumulate in a text that repeats them.
_EXACT_WEIGHT_CODE = 255
_EXACT_WEIGHT_MIN_COUNT = 16
_EXACT_WEIGHT_DTYPE = np.dtype([("node", "<i8"), ("weight", "<f4")])

# The number of distinct words after a context grows as about this power of its count (Heaps' law).
_DIVERSITY_POWER = 0.75


@dataclass(frozen=True)
class Unigrams:
    """Run-length encoded word counts, stored in O(sqrt(tokens)) space.

    Word ids are ordered by descending frequency, so it is enough to store the ``first_ids`` at
    which each distinct value in ``counts`` begins. The last id covers all out-of-vocabulary words.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    end_id: int

    @property
    def words(self) -> int:
        return int(self.first_ids[-1])

    @property
    def tokens(self) -> int:
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    def count(self, ids: np.ndarray) -> np.ndarray:
        return self.counts.astype(float)[
            np.searchsorted(self.first_ids, ids, side="right") - 1
        ]

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Return probabilities with add-0.5 smoothing, including the out-of-vocabulary id."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.words + 1))


@dataclass(frozen=True)
class FrequentBigrams:
    """Sorted ``keys`` and global ``counts`` of the bigrams that are spread across all shards."""

    keys: np.ndarray
    counts: np.ndarray

    @staticmethod
    def key(prev_word: np.ndarray, word: np.ndarray) -> np.ndarray:
        return (splitmix64(prev_word) + word.astype(np.uint64)).view(np.int64)

    def count(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each key, or 0 if it is not a frequent bigram."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        indices = np.searchsorted(self.keys[:-1], keys)
        return self.counts[indices] * (self.keys[indices] == keys)


@dataclass(frozen=True)
class Smoothing:
    """Dirichlet smoothing with priors of ``strength`` times the expected distinct next words."""

    unigrams: Unigrams
    frequent: FrequentBigrams
    strength: float

    def bigrams(
        self, prev_word: np.ndarray, word: np.ndarray, bigram_count=0
    ) -> tuple[np.ndarray, ...]:
        """Return bigram probabilities and backoff factors from the shard-local ``bigram_count``."""
        bigram_count = np.maximum(
            bigram_count, self.frequent.count(self.frequent.key(prev_word, word))
        )
        prev_count = self.unigrams.count(prev_word)
        count = self.unigrams.count(word)
        prior = self._prior(prev_count)
        bigram_prior = self.pair_prior(prev_count, count)
        probability = (bigram_count + prior * self.unigrams.probability(count)) / (
            prev_count + prior
        )
        backoff = np.where(
            word == self.unigrams.end_id,
            1,
            bigram_prior / (bigram_count + bigram_prior),
        )
        return probability, backoff

    def pair_prior(
        self, first_count: np.ndarray, second_count: np.ndarray
    ) -> np.ndarray:
        return self._prior(first_count * second_count / max(self.unigrams.tokens, 1))

    def _prior(self, expected_count: np.ndarray) -> np.ndarray:
        return self.strength * (1 + expected_count) ** _DIVERSITY_POWER


def write_trie(uri: str, smoothing: Smoothing, trigrams: np.ndarray) -> None:
    """Write a trie of ``trigrams``, whose rows are the word, its two predecessors and the count.

    The write is atomic and idempotent: a retried task writes the same bytes.
    """
    word, prev_word, prev2_word, counts = trigrams[
        :, lexicographic_argsort(*trigrams[:3])
    ]
    buffers, nodes = {}, []
    parents = np.zeros(len(word), np.int32)
    is_new = np.zeros(len(word), bool)
    for depth, words in enumerate((word, prev_word, prev2_word)):
        is_new |= change_mask(words)
        starts = np.flatnonzero(is_new)
        level = TrieLevel.encode(
            parents[starts], words[starts], len(nodes[-1]) if nodes else 1
        )
        buffers[f"pointers_{depth}"], buffers[f"words_{depth}"] = level
        nodes.append(starts)
        node_parents = parents[starts]
        parents = np.cumsum(is_new, dtype=np.int32) - 1

    unigrams, (_, bigram_starts, trigram_starts) = smoothing.unigrams, nodes
    bigram_counts = np.add.reduceat(counts, bigram_starts, dtype=float)
    probability, backoff = smoothing.bigrams(
        prev_word[bigram_starts], word[bigram_starts], bigram_counts
    )
    context_counts = (
        unigrams.count(prev2_word[trigram_starts]),
        unigrams.count(prev_word[bigram_starts])[node_parents],
    )
    trigram_counts = np.add.reduceat(counts, trigram_starts, dtype=float)
    boost = trigram_counts / smoothing.pair_prior(*context_counts)
    boost[prev_word[trigram_starts] == unigrams.end_id] = 0
    buffers |= _quantize_weights("bigram", np.log10(probability), bigram_counts)
    buffers |= _quantize_weights("backoff", np.log10(backoff), bigram_counts)
    buffers |= _quantize_weights(
        "trigram", np.log10(probability[node_parents] + boost), trigram_counts
    )

    table = pa.table({name: [buffer] for name, buffer in buffers.items()})
    filesystem, path = fs.FileSystem.from_uri(uri)
    temp_path = f"{path}.{uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, table.schema
    ) as writer:
        writer.write_table(table)
    filesystem.move(temp_path, path)


class TrigramTrie:
    """A stored shard, memory-mapped from a local file system or read into memory from any other."""

    def __init__(self, uri: str, smoothing: Smoothing):
        filesystem, path = fs.FileSystem.from_uri(uri)
        file = (
            pa.memory_map(path)
            if filesystem.type_name == "local"
            else filesystem.open_input_file(path)
        )
        with file:
            batch = pa.ipc.open_file(file).get_batch(0)
        buffers = {name: batch[name][0].as_buffer() for name in batch.schema.names}
        self._levels = [
            TrieLevel(buffers[f"pointers_{depth}"], buffers[f"words_{depth}"])
            for depth in range(3)
        ]
        self._parts, self._smoothing = buffers, smoothing

    def scores(
        self, word: np.ndarray, prev_word: np.ndarray, prev2_word: np.ndarray
    ) -> np.ndarray:
        """Return each trigram's contribution to the log10 probability of its text.

        Adjacent trigrams with a common suffix share lookups in the upper trie levels.
        """
        is_new_bigram = change_mask(word, prev_word)
        bigram_idx = np.cumsum(is_new_bigram) - 1
        word = word[is_new_bigram]
        prev_word = prev_word[is_new_bigram]
        is_new_word = change_mask(word)
        unigram_idx = np.cumsum(is_new_word) - 1
        word = word[is_new_word]

        unigram_nodes = self._levels[0].find(np.zeros(len(word), np.int64), word)
        bigram_nodes = self._levels[1].find(unigram_nodes[unigram_idx], prev_word)
        trigram_nodes = self._levels[2].find(bigram_nodes[bigram_idx], prev2_word)

        bigram_weights = self._weights("bigram", bigram_nodes)
        backoff = self._weights("backoff", bigram_nodes)
        missing_idx = np.flatnonzero(bigram_nodes < 0)
        smoothed = self._smoothing.bigrams(
            prev_word[missing_idx], word[unigram_idx[missing_idx]]
        )
        bigram_weights[missing_idx], backoff[missing_idx] = np.log10(smoothed)
        weights = np.where(
            trigram_nodes < 0,
            bigram_weights[bigram_idx],
            self._weights("trigram", trigram_nodes),
        )
        return weights + backoff[bigram_idx]

    def _weights(self, name: str, nodes: np.ndarray) -> np.ndarray:
        """Return the stored weight of each node, or 0 for a missing node (-1)."""
        buffers = {
            suffix: self._parts[f"{name}_{suffix}"]
            for suffix in ("codes", "means", "exact")
        }
        codes = np.frombuffer(buffers["codes"], np.uint8)
        found_idx = np.flatnonzero(nodes >= 0)
        weights = np.zeros(len(nodes))
        found_codes = codes[nodes[found_idx]]
        weights[found_idx] = np.frombuffer(buffers["means"])[found_codes]
        exact = np.frombuffer(buffers["exact"], _EXACT_WEIGHT_DTYPE)
        exact_idx = found_idx[found_codes == _EXACT_WEIGHT_CODE]
        weights[exact_idx] = exact["weight"][
            np.searchsorted(exact["node"], nodes[exact_idx])
        ]
        return weights


def _quantize_weights(
    name: str, weights: np.ndarray, ngram_counts: np.ndarray
) -> dict[str, bytes]:
    """Quantize weights to one-byte codes. Each code decodes to its bin's mean, so errors cancel."""
    low = weights.min(initial=0)
    high = weights.max(initial=0)
    codes = np.rint(
        (weights - low) * ((_EXACT_WEIGHT_CODE - 1) / (high - low or 1))
    ).astype(np.uint8)
    frequent_nodes = np.flatnonzero(ngram_counts >= _EXACT_WEIGHT_MIN_COUNT)
    codes[frequent_nodes] = _EXACT_WEIGHT_CODE
    bin_sums, bin_counts = (
        np.bincount(codes, values, _EXACT_WEIGHT_CODE + 1) for values in (weights, None)
    )
    exact = np.rec.fromarrays(
        [frequent_nodes, weights[frequent_nodes]], _EXACT_WEIGHT_DTYPE
    )
    arrays = {
        "codes": codes,
        "means": bin_sums / np.maximum(bin_counts, 1),
        "exact": exact,
    }
    return {f"{name}_{suffix}": array.tobytes() for suffix, array in arrays.items()}
