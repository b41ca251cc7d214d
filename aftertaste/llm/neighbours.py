"""Approximate nearest neighbour search using collision-counting LSH (Huang et al., 2015).

The index stores unit vectors sorted by their projection onto each of several random directions. A
query searches a window around its own projection in each sorted array. Every window containing a
vector counts as one collision, and vectors with enough collisions are scored exactly. The windows
expand, simulating wider hash buckets (virtual rehashing), until the top-scoring candidates fall
within the current search radius.

The index is partitioned into shards and the queries into blocks, both of bounded size. Every block
is searched against every shard, and the per-shard top-k results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    forall,
    isnotnull,
    least,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from aftertaste.llm.binomial import binomial_lower_cutoff
from aftertaste.operators.joins import lookup_join
from aftertaste.operators.ordering import top_per_group
from aftertaste.workspace import materialize

# Unit vectors are at most distance 2 apart. The radius starts here and at most doubles per iteration.
_INITIAL_RADIUS = 0.25


@dataclass(frozen=True)
class CollisionCountingLsh:
    """LSH parameters. At radius ``r``, a window extends ``window * r`` on each side of the query, in
    standard deviations of a projection. A vector within that radius misses the collision threshold
    across the ``projections`` with probability at most ``miss_rate``. Each shard or query block has
    about ``group_rows`` vectors, or fewer if it would exceed ``group_values`` vector components.
    """

    projections: int = 64
    window: float = 1.5
    miss_rate: float = 0.1
    group_rows: int = 8192
    group_values: int = 2**21
    seed: int = 0

    @property
    def threshold(self) -> int:
        """Minimum number of collisions for a vector to be scored exactly."""
        collision_prob = math.erf(self.window / math.sqrt(2))
        return max(
            binomial_lower_cutoff(self.projections, collision_prob, self.miss_rate), 1
        )

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Return random projections with one row per direction. Directions are orthogonal where the
        dimensionality allows, giving collision counts lower variance than independent directions.
        """
        dimensions = vectors.shape[1]
        rng = np.random.default_rng(self.seed)
        shape = dimensions, min(dimensions, self.projections)
        basis_offsets = range(0, self.projections, dimensions)
        directions = np.hstack(
            [np.linalg.qr(rng.standard_normal(shape))[0] for _ in basis_offsets]
        )
        unit_vectors = vectors / _norms(vectors)[:, None]
        return (
            math.sqrt(dimensions) * directions.T[: self.projections] @ unit_vectors.T
        ).astype("f4")


@dataclass(frozen=True)
class NeighbourIndex:
    """Sharded LSH index. ``shards`` is a materialized table with one row per shard."""

    shards: DataFrame
    hashing: CollisionCountingLsh

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the ``k`` approximate nearest neighbours for each of ``queries`` (vec_id, embedding).

        Output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (exact cosine
        similarity). Ties are broken by the smaller id. Self-matches are excluded. A query is compared
        only with vectors of the same dimensionality, and all are returned if there are at most ``k``.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        blocks = _partition_vectors(queries, self.hashing).groupBy(
            "dimensions", "group"
        )
        blocks = blocks.agg(
            collect_list(struct("vec_id", "embedding")).alias("queries")
        )
        blocks = materialize(blocks.withColumnRenamed("group", "block"))
        tiles = self.shards.select("dimensions", "shard")
        tiles = materialize(
            tiles.join(blocks.select("dimensions", "block"), "dimensions")
        )
        tiles = tiles.join(blocks, ["dimensions", "block"]).join(
            tiles.join(self.shards, ["dimensions", "shard"]),
            ["dimensions", "shard", "block"],
        )
        search_fn = partial(_search_tiles, self.hashing, k)
        candidates = tiles.mapInArrow(
            search_fn, "query_id long, vec_id long, score double"
        )
        nearest = top_per_group(
            candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return nearest.select("query_id", col("rank").cast("int"), "vec_id", "score")


def build_index(
    embeddings: DataFrame, hashing: CollisionCountingLsh = CollisionCountingLsh()
) -> NeighbourIndex:
    """Build an index over ``embeddings`` (vec_id, embedding), without training or sampling.

    Both indexing and search skip rows with a null id, a null, empty or zero vector, or a null or
    non-finite vector component. Rows are deduplicated by id.
    """
    schema = "dimensions int, shard long, ids binary, vectors binary, sorted binary, rows binary"
    groups = _partition_vectors(embeddings, hashing).groupBy("dimensions", "group")
    shards = groups.applyInArrow(lambda table: _index_shard(hashing, table), schema)
    return NeighbourIndex(materialize(shards), hashing)


def _partition_vectors(
    embeddings: DataFrame, hashing: CollisionCountingLsh
) -> DataFrame:
    """Hash-partition valid vectors by id so that identical vectors do not cause skew."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id") & is_finite & exists(vector, lambda value: value != 0)
    )
    vectors = embeddings.filter(is_valid).groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    vectors = vectors.agg(F.min(vector).alias("embedding"))
    vectors = materialize(vectors.withColumn("dimensions", size("embedding")))
    rows_per_group = least(
        lit(hashing.group_rows), ceil(hashing.group_values / col("dimensions"))
    )
    group_counts = vectors.groupBy("dimensions").agg(
        ceil(count("*") / rows_per_group).alias("groups")
    )
    vectors = lookup_join(vectors, materialize(group_counts), ["dimensions"])
    return vectors.withColumn("group", pmod(xxhash64("vec_id"), "groups")).drop(
        "groups"
    )


def _to_scaled_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Return a matrix with rows scaled by powers of two to avoid overflow without changing cosines."""
    vectors = embeddings.flatten().to_numpy().reshape(len(embeddings), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _index_shard(hashing: CollisionCountingLsh, table: pa.Table) -> pa.Table:
    vectors = _to_scaled_matrix(table["embedding"].combine_chunks())
    projections = hashing.project(vectors)
    sort_indices = np.argsort(projections, axis=1)
    shard = {
        "dimensions": table["dimensions"][:1],
        "shard": table["group"][:1],
        "ids": [table["vec_id"].to_numpy().tobytes()],
        "vectors": [vectors.tobytes()],
        "sorted": [np.take_along_axis(projections, sort_indices, axis=1).tobytes()],
        "rows": [sort_indices.astype(np.int32).tobytes()],
    }
    return pa.table(shard)


def _search_tiles(
    hashing: CollisionCountingLsh, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in (row for batch in batches for row in batch.to_struct_array()):
        shard, queries = _Shard(hashing, tile), tile["queries"].values
        query_ids = queries.field("vec_id").to_numpy()
        vectors = _to_scaled_matrix(queries.field("embedding"))
        queries = zip(query_ids, vectors, hashing.project(vectors).T)
        ids, scores = zip(*(shard.nearest(*query, k) for query in queries))
        repeated_query_ids = np.repeat(
            query_ids, [len(neighbour_ids) for neighbour_ids in ids]
        )
        columns = [repeated_query_ids, np.concatenate(ids), np.concatenate(scores)]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


class _Shard:
    def __init__(self, hashing: CollisionCountingLsh, stored: pa.StructScalar):
        def read_array(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(stored[name].as_py(), dtype)

        self._window = hashing.window
        self._threshold = hashing.threshold
        self._ids = read_array("ids", np.int64)
        self._vectors = read_array("vectors", np.float64).reshape(len(self._ids), -1)
        self._norms = _norms(self._vectors)
        self._rows = read_array("rows", np.int32).astype(np.intp)
        # Offset the concatenated sorted arrays into disjoint ranges so one searchsorted covers all.
        self._widest = 2 * math.sqrt(self._vectors.shape[1]) + 1
        self._shifts = 4 * self._widest * np.arange(hashing.projections)
        self._sorted = read_array("sorted", np.float32) + np.repeat(
            self._shifts, len(self._ids)
        )

    def nearest(
        self, query_id: int, vector: np.ndarray, projections: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        centres = projections + self._shifts
        low = high = np.searchsorted(self._sorted, centres).tolist()
        collisions = np.zeros(len(self._ids), np.int64)
        is_pending = self._ids != query_id
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        radius = _INITIAL_RADIUS
        while True:
            half_width = min(self._window * radius, self._widest)
            new_low, new_high = self._sorted.searchsorted(
                [centres - half_width, centres + half_width]
            ).tolist()
            new_rows = [
                self._rows[start:stop]
                for start, stop in zip(new_low + high, low + new_high)
            ]
            collisions += np.bincount(
                np.concatenate(new_rows), minlength=len(collisions)
            )
            low, high = new_low, new_high

            candidates = np.flatnonzero(is_pending & (collisions >= self._threshold))
            is_pending[candidates] = False
            dot_products = (self._vectors[candidates] * vector).sum(axis=1)
            scores = np.append(
                scores, dot_products / (self._norms[candidates] * _norms(vector))
            )
            ids = np.append(ids, self._ids[candidates])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]

            kth_distance = (
                math.sqrt(max(2 - 2 * scores[-1], 0)) if len(ids) == k else math.inf
            )
            if kth_distance <= radius or half_width == self._widest:
                return ids, scores
            radius = min(2 * radius, kth_distance)
