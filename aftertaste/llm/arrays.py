"""NumPy helpers for the work inside a task.

Ragged data is one flat array together with ``counts``, the length of each run in it.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_PACKED_SHAPE = "<BBI"


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each run starts, followed by where the last one ends."""
    result = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=result[1:])
    return result


def run_ids(counts: np.ndarray) -> np.ndarray:
    """For each element, the number of its run."""
    return np.repeat(np.arange(len(counts), dtype=np.int32), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of several ranges, one range after the other."""
    bounds = run_offsets(counts)
    positions = np.repeat(starts - bounds[:-1], counts)
    positions += np.arange(bounds[-1])
    return positions


def run_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each run, 0 for an empty one."""
    sums = np.zeros(len(counts), np.float64 if values.dtype.kind == "f" else np.int64)
    filled = counts > 0
    sums[filled] = np.add.reduceat(
        values, run_offsets(counts)[:-1][filled], dtype=sums.dtype
    )
    return sums


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it. The first row does."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def lexicographic_argsort(*columns: np.ndarray) -> np.ndarray:
    """The stable order of rows of non-negative integers, by the first column, then the second...

    Each pass sorts values that carry their own position in their low bits, which is several times
    faster than sorting positions by their values.
    """
    positions = np.arange(len(columns[0]))
    bits = len(positions).bit_length()
    order = positions
    for column in reversed(columns):
        keys = column[order].astype(np.int64, copy=False)
        if int(keys.max(initial=0)).bit_length() + bits > 63:
            order = order[np.argsort(keys, kind="stable")]
            continue
        keys <<= bits
        keys |= positions
        keys.sort()
        keys &= (1 << bits) - 1
        order = order[keys]
    return order


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers one to one into 64 well-mixed bits, with the constants of SplitMix64."""
    mixed = values.astype(np.uint64) + _GOLDEN_RATIO
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` well-mixed hashes from each position on, as far as they reach."""
    combined = hashes[: max(len(hashes) - width + 1, 0)].copy()
    for step in range(1, width):
        combined *= _GOLDEN_RATIO
        combined += hashes[step : step + len(combined)]
    return combined


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(run_offsets(counts).astype(np.int32), values)


def pack(*columns: np.ndarray) -> bytes:
    """Compress equally long columns of non-negative integers. Small numbers take little room."""
    largest = max(int(column.max(initial=0)) for column in columns)
    numbers = np.stack(columns, dtype=np.min_scalar_type(largest), casting="unsafe")
    planes = (
        numbers.view(np.uint8)
        .reshape(*numbers.shape, numbers.itemsize)
        .transpose(0, 2, 1)
    )
    content = pa.compress(planes.tobytes(), "zstd", asbytes=True)
    return struct.pack(_PACKED_SHAPE, *planes.shape) + content


def unpack(packed: bytes) -> np.ndarray:
    """The columns that :func:`pack` was given, as the rows of an array of unsigned integers."""
    columns, width, length = struct.unpack_from(_PACKED_SHAPE, packed)
    content = packed[struct.calcsize(_PACKED_SHAPE) :]
    content = pa.decompress(content, columns * width * length, "zstd")
    planes = np.frombuffer(content, np.uint8).reshape(columns, width, length)
    numbers = np.empty((columns, length, width), np.uint8)
    for byte in range(width):
        numbers[:, :, byte] = planes[:, byte]
    return numbers.view(f"<u{width}")[:, :, 0]
