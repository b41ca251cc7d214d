"""Fixed-length sequence packing using best-fit decreasing with conflict constraints.

Only documents longer than the sequence length are split (Ding et al., 2024). Chunks are
hash-partitioned evenly into shards of bounded size, regardless of source or cluster. Within a shard,
chunks are placed longest first into the fullest bin with enough free space and no conflicts.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from aftertaste.llm.tokens import word_count
from aftertaste.workspace import materialize

_CHUNK_COLUMNS = ["doc_id", "copy", "source", "cluster", "start", "length"]
_BINS_PER_SHARD = 2**32
_COPIES_PER_RUN = 10_000


@dataclass(frozen=True)
class PackingConstraints:
    """Limits each bin to ``capacity`` tokens from at most ``max_sources`` sources. A bin cannot
    contain both sources of a ``kept_apart`` pair, or two chunks from the same duplicate cluster.
    """

    capacity: int = 2048
    max_sources: int = 4
    kept_apart: tuple[tuple[str | None, str | None], ...] = ()
    shard_pieces: int = 20_000

    def __post_init__(self):
        if min(self.capacity, self.max_sources, self.shard_pieces) < 1:
            raise ValueError(
                "capacity, max_sources and shard_pieces must be at least 1"
            )


def pack_documents(
    documents: DataFrame,
    constraints: PackingConstraints = PackingConstraints(),
    size: Column | None = None,
    cluster: Column | None = None,
) -> DataFrame:
    """Pack all tokens of ``documents`` (doc_id, text, source) into bins.

    ``size`` is the token count and defaults to the word count. ``cluster`` is the duplicate cluster
    key and defaults to a hash of the text; null clusters never conflict. Each output row is a chunk
    of ``length`` tokens beginning at ``start`` in its document, placed at ``offset`` in ``bin_id``.

    Duplicate rows are all packed and are numbered by ``copy``. An empty document produces one row of
    length 0 with no bin. A null source is treated as a regular source. Ties are broken by row
    values, so the result is independent of partitioning.
    """
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    cluster = xxhash64("text") if cluster is None else cluster
    doc_sizes = documents.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        cluster.cast("string").alias("cluster"),
        size.alias("size"),
    )
    doc_sizes = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("copies"))
    )
    n_chunks = doc_sizes.select(
        F.sum(col("copies") * ceil(col("size") / constraints.capacity))
    ).head()[0]
    shard = pmod(
        xxhash64(*_CHUNK_COLUMNS), lit((n_chunks or 0) // constraints.shard_pieces + 1)
    )
    chunks = _split_into_chunks(doc_sizes.filter("size > 0"), constraints.capacity)
    schema = f"{chunks.schema.toNullable().toDDL()}, bin_id long, offset long"
    shards = chunks.withColumn("shard", shard).groupBy("shard")
    packed = shards.applyInArrow(lambda table: _pack_shard(constraints, table), schema)
    return packed.unionByName(
        _split_into_chunks(doc_sizes.filter("size = 0"), constraints.capacity), True
    )


def _split_into_chunks(doc_sizes: DataFrame, capacity: int) -> DataFrame:
    # Explode copies in batches so that a heavily duplicated row is spread across tasks.
    last_copy = col("copies") - 1
    batches = sequence(lit(0), last_copy, lit(_COPIES_PER_RUN))
    batches = doc_sizes.withColumn("run", explode(batches)).repartition(
        "doc_id", "cluster", "run"
    )
    copy_ids = sequence("run", least(col("run") + _COPIES_PER_RUN - 1, last_copy))
    starts = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(capacity))
    chunks = batches.withColumn("copy", explode(copy_ids)).withColumn(
        "start", explode(starts)
    )
    length = least(col("size") - col("start"), lit(capacity))
    return chunks.withColumn("length", length).select(*_CHUNK_COLUMNS)


def _pack_shard(constraints: PackingConstraints, chunks: pa.Table) -> pa.Table:
    tiebreakers = [
        (name, "ascending") for name in ("cluster", "source", "doc_id", "copy", "start")
    ]
    chunks = chunks.sort_by([("length", "descending"), *tiebreakers])
    sources = chunks["source"].combine_chunks().dictionary_encode("encode")
    source_bits = {
        name: 1 << i for i, name in enumerate(sources.dictionary.to_pylist())
    }
    conflict_masks = dict.fromkeys(source_bits.values(), 0)
    for source_a, source_b in constraints.kept_apart:
        if source_a in source_bits and source_b in source_bits:
            conflict_masks[source_bits[source_a]] |= source_bits[source_b]
            conflict_masks[source_bits[source_b]] |= source_bits[source_a]

    # Only clusters with multiple chunks in this shard can conflict, so only those are assigned a bit.
    clusters = (
        chunks["cluster"].combine_chunks().dictionary_encode().indices.fill_null(-1)
    )
    clusters = clusters.to_numpy() + 1
    can_conflict = np.bincount(clusters) > 1
    can_conflict[0] = False
    clusters = (np.cumsum(can_conflict) * can_conflict)[clusters]

    chunk_keys = zip(
        chunks["length"].to_pylist(), sources.indices.to_pylist(), clusters.tolist()
    )
    bins, placements = _OpenBins(constraints), []
    for (length, source, cluster), group in groupby(chunk_keys):
        masks = 1 << source, conflict_masks[1 << source], 1 << cluster >> 1
        placements.extend(bins.place(len(list(group)), length, *masks))
    bin_indices, offsets = np.array(placements).T
    bin_ids = chunks["shard"][0].as_py() * _BINS_PER_SHARD + bin_indices
    packed = chunks.select(_CHUNK_COLUMNS).append_column("bin_id", pa.array(bin_ids))
    return packed.append_column("offset", pa.array(offsets))


class _OpenBins:
    """Open bins sorted by free space, each with bitmasks of its sources and clusters."""

    def __init__(self, constraints: PackingConstraints):
        self._rules = constraints
        self._by_room: list[tuple[int, int]] = []
        self._sources: list[int] = []
        self._clusters: list[int] = []

    def place(
        self,
        count: int,
        length: int,
        source_bit: int,
        conflict_mask: int,
        cluster_bit: int,
    ) -> Iterator[tuple[int, int]]:
        """Place ``count`` equivalent chunks, yielding the bin index and offset of each."""
        # A bin that rejects one of these chunks rejects the rest, so resume the search from there.
        search_key = length, 0
        for _ in range(count):
            pos = bisect_left(self._by_room, search_key)
            while pos < len(self._by_room):
                if self._accepts(
                    self._by_room[pos][1], source_bit, conflict_mask, cluster_bit
                ):
                    break
                pos += 1
            free_space, bin_idx = (
                self._by_room.pop(pos) if pos < len(self._by_room) else self._new_bin()
            )
            self._sources[bin_idx] |= source_bit
            self._clusters[bin_idx] |= cluster_bit
            if free_space > length:
                insort(self._by_room, (free_space - length, bin_idx))
            fits_next = free_space >= 2 * length and self._accepts(
                bin_idx, source_bit, conflict_mask, cluster_bit
            )
            search_key = (free_space - length if fits_next else free_space), bin_idx
            yield bin_idx, self._rules.capacity - free_space

    def _accepts(
        self, bin_idx: int, source_bit: int, conflict_mask: int, cluster_bit: int
    ) -> bool:
        source_mask = self._sources[bin_idx]
        if self._clusters[bin_idx] & cluster_bit or source_mask & conflict_mask:
            return False
        return (source_mask | source_bit).bit_count() <= self._rules.max_sources

    def _new_bin(self) -> tuple[int, int]:
        self._sources.append(0)
        self._clusters.append(0)
        return self._rules.capacity, len(self._sources) - 1
