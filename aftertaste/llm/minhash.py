"""Word shingles and their b-bit MinHash signatures (Li and König, 2010)."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import expr

from aftertaste.llm.arrays import (
    change_mask,
    to_list_array,
    run_offsets,
    concat_ranges,
    splitmix64,
    rolling_hashes,
)
from aftertaste.llm.binomial import binomial_lower_cutoff
from aftertaste.llm.tokens import Tokens, hash_strings, make_text_udf

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """Similarity criteria and LSH parameters for near-duplicate candidate generation.

    Each text is ASCII-lowercased and represented as a set of shingles of ``shingle_words`` words.
    A shorter text has one shingle, and a text without words has none. Two sets are similar if their
    Jaccard similarity is at least ``threshold``. Candidates are found by LSH banding, then filtered
    by an estimate from the low ``bits`` bits of each of the ``hashes`` MinHash values. Each stage
    has a false negative rate of at most ``miss_rate`` for a pair at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 256
    bits: int = 2
    miss_rate: float = 5e-6

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {self.threshold}"
            )
        if self.hashes < 64 or self.hashes % 64 or not 1 <= self.bits <= 8:
            raise ValueError(
                "hashes must be a multiple of 64, and bits must be from 1 to 8"
            )

    @property
    def band_width(self) -> int:
        """The largest LSH band width that satisfies ``miss_rate``, minimizing false positives."""
        for width in range(self.hashes, 1, -1):
            if (1 - self.threshold**width) ** (self.hashes // width) <= self.miss_rate:
                return width
        return 1

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to qualify for exact comparison."""
        match_prob = self.threshold + (1 - self.threshold) * 0.5**self.bits
        min_matches = binomial_lower_cutoff(self.hashes, match_prob, self.miss_rate)
        return self._corrected(self.hashes - min_matches + 0.5)

    def is_similar(self, overlap, size_a, size_b):
        """Apply the exact Jaccard test to columns or arrays of intersection and set sizes."""
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return (
            overlap * threshold.denominator
            >= (size_a + size_b - overlap) * threshold.numerator
        )

    def estimate(self, left_col: str, right_col: str) -> Column:
        """Estimate the Jaccard similarity between two signature columns."""
        longs_per_plane = self.hashes // 64
        groups = [
            range(i, longs_per_plane * self.bits, longs_per_plane)
            for i in range(longs_per_plane)
        ]
        diffs = [
            " | ".join(f"({left_col}[{i}] ^ {right_col}[{i}])" for i in idx)
            for idx in groups
        ]
        return self._corrected(expr(" + ".join(f"bit_count({diff})" for diff in diffs)))

    def estimates(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between ``signature`` and each of ``others``."""
        bit_planes = (others ^ signature).reshape(
            len(others), self.bits, self.hashes // 64
        )
        diffs = np.bitwise_or.reduce(bit_planes, axis=1).view(np.uint64)
        return self._corrected(np.bitwise_count(diffs).sum(axis=1))

    def sketch(self, text: Column | str) -> Column:
        """Return the shingle set's size, fingerprint, packed signature and LSH bucket per band."""
        schema = "n_shingles long, fingerprint binary, signature array<long>, buckets array<long>"
        return make_text_udf(self._sketches, schema)(text)

    def shingles(self, text: Column | str) -> Column:
        """Return the full shingle set as sorted 64-bit hashes."""
        return make_text_udf(self._shingle_lists, "shingles array<long>")(text)[
            "shingles"
        ]

    def _corrected(self, mismatches):
        """Convert a mismatch count to a similarity, correcting for random low-bit collisions."""
        collision_prob = 0.5**self.bits
        return (1 - mismatches / self.hashes - collision_prob) / (1 - collision_prob)

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        tokens = Tokens.of(pc.ascii_lower(texts))
        # Zero-pad each text so that a short text still produces one full-length shingle.
        starts = run_offsets(tokens.counts + self.shingle_words - 1)
        words = np.zeros(starts[-1], np.uint64)
        words[concat_ranges(starts[:-1], tokens.counts)] = hash_strings(
            tokens.vocabulary
        )[tokens.ids]
        shingles = rolling_hashes(words, self.shingle_words).view(np.int64)
        counts = np.maximum(tokens.counts - self.shingle_words + 1, tokens.counts > 0)
        sorted_shingles = (
            np.sort(shingles[start : start + n]) for start, n in zip(starts, counts)
        )
        return [hashes[change_mask(hashes)] for hashes in sorted_shingles]

    def _shingle_lists(self, texts: pa.Array) -> dict[str, pa.Array]:
        return {"shingles": pa.array(self._sets(texts), pa.list_(pa.int64()))}

    def _minima(self, sets: list[np.ndarray]) -> np.ndarray:
        # Multiplying by an odd number permutes the 32-bit integers.
        multipliers = splitmix64(np.arange(self.hashes)).astype(np.uint32) | np.uint32(
            1
        )
        minhashes = np.full(
            (len(sets), self.hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for running_min, shingles in zip(minhashes, sets):
            values = (shingles >> 32).astype(np.uint32)
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
                permuted = (
                    values[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
                )
                np.minimum(running_min, permuted.min(axis=0), out=running_min)
        return splitmix64(minhashes)

    def _sketches(self, texts: pa.Array) -> dict[str, pa.Array]:
        sets = self._sets(texts)
        minhashes = self._minima(sets)
        low_bytes = minhashes.astype(np.uint8)
        bit_planes = np.hstack([low_bytes >> bit & 1 for bit in range(self.bits)])
        signatures = np.packbits(bit_planes, axis=1).view(np.int64)
        width = self.band_width
        bands = minhashes[:, : self.hashes // width * width].reshape(
            len(sets), -1, width
        )
        buckets = bands.sum(axis=2).view(np.int64)
        return {
            "n_shingles": pa.array([len(hashes) for hashes in sets], pa.int64()),
            "fingerprint": pa.array(
                [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets]
            ),
            "signature": to_list_array(
                signatures.ravel(), np.full(len(sets), signatures.shape[1])
            ),
            "buckets": to_list_array(
                buckets.ravel(), np.full(len(sets), buckets.shape[1])
            ),
        }
