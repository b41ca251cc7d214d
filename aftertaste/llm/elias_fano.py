"""Elias-Fano encoded sequences and trie levels (Pibiri and Venturini, 2017).

All lookups are vectorized and operate on the encoded bytes, which may be memory-mapped.
"""

from __future__ import annotations

import struct

import numpy as np

from aftertaste.llm.arrays import run_offsets

_HEADER = "<QQ"
_HEADER_BYTES = struct.calcsize(_HEADER)


class EliasFano:
    """Non-decreasing integers encoded in about ``2 + log2(max_value / length)`` bits each.

    The low bits of each value are bit-packed. The high bits are unary-coded: the value at index
    ``i`` sets the bit at position ``high_part + i``.
    """

    def __init__(self, stored):
        self._low_bits, num_high_bytes = struct.unpack_from(_HEADER, stored)
        high = np.frombuffer(stored, np.uint8, num_high_bytes, _HEADER_BYTES)
        low = np.frombuffer(stored, np.uint8, offset=_HEADER_BYTES + num_high_bytes)
        self._low_words = np.ndarray(len(low) - 7, "<i8", low, strides=(1,))
        # Build the select indexes: each value's high part (bucket) and each bucket's start index.
        bits = np.unpackbits(high).view(bool)
        ones = np.flatnonzero(bits)
        zeros = np.flatnonzero(~bits)
        self._high_parts = (ones - np.arange(len(ones))).astype(np.int32)
        self._starts = np.r_[0, zeros - np.arange(len(zeros)), len(ones)].astype(
            np.int32
        )

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Encode a non-decreasing integer sequence. ``values`` must not be empty."""
        values = np.ascontiguousarray(values, "<i8")
        low_bits = min(max((int(values[-1]) // len(values)).bit_length() - 1, 0), 56)
        high = np.zeros((values[-1] >> low_bits) + len(values) + 1, bool)
        high[(values >> low_bits) + np.arange(len(values))] = True
        high = np.packbits(high).tobytes()
        low = np.unpackbits(values.view(np.uint8).reshape(-1, 8), 1, low_bits, "little")
        low = np.packbits(low, bitorder="little").tobytes()
        return struct.pack(_HEADER, low_bits, len(high)) + high + low + bytes(8)

    def __len__(self) -> int:
        return len(self._high_parts)

    def at(self, indices: np.ndarray) -> np.ndarray:
        return self._high_parts[indices].astype(np.int64) << self._low_bits | self._low(
            indices
        )

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or ``len(self)`` if none exists."""
        buckets = np.minimum(targets >> self._low_bits, len(self._starts) - 2)
        target_low = targets & (1 << self._low_bits) - 1
        start = self._starts[buckets].astype(np.int64)
        stop = self._starts[buckets + 1].astype(np.int64)
        active = np.flatnonzero(start < stop)
        while len(active):
            left, right = start[active], stop[active]
            mid = (left + right) >> 1
            is_below = self._low(mid) < target_low[active]
            left = np.where(is_below, mid + 1, left)
            right = np.where(is_below, right, mid)
            start[active], stop[active] = left, right
            active = active[left < right]
        return start

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._low_bits
        return (
            self._low_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._low_bits) - 1
        )


class TrieLevel:
    """The child nodes of the previous trie level, indexed in (parent, word) order.

    ``pointers`` holds the start offset of each parent's children. ``words`` offsets each child's
    word ID by the last value before its sibling group, making the level one increasing sequence.
    """

    def __init__(self, pointers, words):
        self._pointers = EliasFano(pointers)
        self._words = EliasFano(words)

    @staticmethod
    def encode(
        parents: np.ndarray, words: np.ndarray, parent_count: int
    ) -> tuple[bytes, bytes]:
        """Encode a trie level from sorted, distinct (parent, word) pairs."""
        pointers = run_offsets(np.bincount(parents, minlength=parent_count))
        values = np.r_[0, words.astype(np.int64) + 1]
        base_offsets = run_offsets(
            np.where(np.diff(pointers) > 0, values[pointers[1:]], 0)
        )
        values[1:] += base_offsets[parents]
        return EliasFano.encode(pointers), EliasFano.encode(values)

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child index for each (parent, word), or -1 if absent or the parent is -1."""
        active = np.flatnonzero(parents >= 0)
        start = self._pointers.at(parents[active])
        stop = self._pointers.at(parents[active] + 1)
        targets = self._words.at(start) + words[active].astype(np.int64) + 1
        indices = np.minimum(self._words.successor(targets), stop)
        children = np.full(len(parents), -1)
        children[active] = np.where(self._words.at(indices) == targets, indices - 1, -1)
        return children
