"""Near-duplicate detection using b-bit MinHash and locality-sensitive hashing (LSH).

Documents that match on a MinHash band share a bucket and become candidates. Similarity is estimated
from packed signatures, and every edge is verified against the full shingle sets. Buckets are never
truncated or exploded into all pairs:

1. Deduplicate documents with identical shingle sets.
2. Compare each bucket member with the bucket's hub, its most central member. This connects most of
   a duplicate group in linear time, regardless of its size.
3. Prune members of oversized buckets that share too few shingles with other groups to form another
   edge. This removes documents that only have a passage in common.
4. Partition the remaining members into tiles of bounded size and compare members of different
   groups within each tile. A tile emits only the edges that merge groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from aftertaste.llm.arrays import run_sums
from aftertaste.llm.minhash import MinHash
from aftertaste.llm.rows import filter_by_ids, deduplicate_documents
from aftertaste.llm.tokens import limit_arrow_batch_size
from aftertaste.operators.components import (
    compose_root_mappings,
    connected_components,
    relabel_with_roots,
)
from aftertaste.operators.joins import lookup_join
from aftertaste.workspace import Store, materialize, temporary_tables

# A tile is a pair of blocks, each limited to roughly this many documents or shingles.
_BLOCK_DOCUMENTS = 256
_BLOCK_SHINGLES = 2**20


def find_near_duplicates(
    documents: DataFrame,
    scheme: MinHash = MinHash(),
    block_documents: int = _BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster ``documents`` (doc_id, text). Return each document's ``n_shingles``, ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether it has that id).

    Documents with no words, null text or a null id are never matched. Rows with the same id are
    assumed to be duplicates, and each produces an output row. ``block_documents`` affects the
    execution plan but not the result.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    sketches = texts.select("doc_id", scheme.sketch("text").alias("sketch"))
    with limit_arrow_batch_size(documents.sparkSession), temporary_tables(
        documents.sparkSession
    ) as store:
        sketches = store(sketches.select("doc_id", "sketch.*"))
        unique_sketches, duplicate_roots = _deduplicate_shingle_sets(sketches, store)
        candidates = _find_candidates(unique_sketches, texts, scheme, store)
        roots = connected_components(_link_to_hubs(candidates, scheme, store), store)
        labelled = relabel_with_roots(
            candidates.withColumn("group", col("doc_id")), "group", roots
        )
        members = store(
            _filter_unresolved_members(labelled, scheme, block_documents, store)
        )
        edges = _find_edges_in_tiles(
            _assign_tiles(members, block_documents, store), candidates, scheme
        )
        roots = store(compose_root_mappings(roots, connected_components(edges, store)))
        roots = store(compose_root_mappings(duplicate_roots, roots)).withColumnRenamed(
            "node", "doc_id"
        )
        docs_with_roots = lookup_join(
            sketches.select("doc_id", "n_shingles"), roots, ["doc_id"], "left"
        )
        component = coalesce("root", "doc_id").alias("component_id")
        is_canonical = isnull("root").alias("kept")
        return materialize(
            docs_with_roots.select("doc_id", "n_shingles", component, is_canonical)
        )


def drop_near_duplicates(
    documents: DataFrame, scheme: MinHash = MinHash()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows with the same id and text are deduplicated to a single row. Rows with a null id are
    always kept.
    """
    ids = (
        find_near_duplicates(documents, scheme)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
    )
    ids = materialize(ids.agg(count("*").alias("n")).filter("NOT kept OR n > 1"))
    unique_docs = filter_by_ids(documents, ids, "left_anti")
    repeated_ids = ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        deduplicate_documents(
            filter_by_ids(documents, materialize(repeated_ids), "left_semi")
        )
    )


def _deduplicate_shingle_sets(
    sketches: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id sketch per shingle set and a ``(node, root)`` mapping for duplicates."""
    sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    canonical = min_by(struct("doc_id", "n_shingles", "signature", "buckets"), "doc_id")
    unique_sketches = sketches.groupBy("fingerprint").agg(
        canonical.alias("first"), count("*").alias("n")
    )
    unique_sketches = store(unique_sketches.select("fingerprint", "n", "first.*"))
    roots = store(
        unique_sketches.filter("n > 1").selectExpr("fingerprint", "n", "doc_id AS root")
    )
    nodes = sketches.selectExpr("fingerprint", "doc_id AS node")
    duplicate_roots = lookup_join(nodes, roots, ["fingerprint"], key_rows="n")
    return (
        unique_sketches,
        duplicate_roots.filter("node != root").select("node", "root").distinct(),
    )


def _find_candidates(
    sketches: DataFrame, texts: DataFrame, scheme: MinHash, store: Store
) -> DataFrame:
    """Return documents that share an LSH bucket, with their shared buckets and full shingle sets."""
    members = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        count("*").alias("members"), F.min("n_shingles").alias("smallest_set")
    )
    buckets = store(buckets.filter("members > 1"))
    candidates = lookup_join(
        members.drop("n_shingles"), buckets, ["bucket"], key_rows="members"
    )
    candidates = store(
        candidates.groupBy("doc_id").agg(
            collect_list(struct("bucket", "members", "smallest_set")).alias("buckets"),
            F.sum("members").alias("centrality"),
            F.max("members").alias("largest_bucket"),
        )
    )
    texts = filter_by_ids(texts, store(candidates.select("doc_id")), "left_semi")
    shingle_sets = texts.select("doc_id", scheme.shingles("text").alias("shingles"))
    candidates = candidates.join(
        sketches.select("doc_id", "n_shingles", "signature"), "doc_id"
    )
    return store(candidates.join(shingle_sets.dropDuplicates(["doc_id"]), "doc_id"))


def _link_to_hubs(candidates: DataFrame, scheme: MinHash, store: Store) -> DataFrame:
    members = candidates.select("doc_id", "signature", "centrality", inline("buckets"))
    most_central = F.max(struct("centrality", "doc_id", "signature")).alias("hub")
    hubs = store(members.groupBy("bucket", "members").agg(most_central))
    pairs = lookup_join(members.drop("members"), hubs, ["bucket"], key_rows="members")
    pairs = pairs.filter(
        scheme.estimate("signature", "hub.signature") >= scheme.least_estimate
    )
    pairs = store(
        pairs.selectExpr("doc_id AS a", "hub.doc_id AS b").filter("a != b").distinct()
    )
    pair_counts = pairs.groupBy("b").agg(count("*").alias("partners"))
    hub_sets = candidates.selectExpr("doc_id AS b", "shingles AS hub_shingles").join(
        pair_counts, "b"
    )
    pairs = pairs.join(candidates.selectExpr("doc_id AS a", "shingles"), "a")
    pairs = lookup_join(pairs, store(hub_sets), ["b"], key_rows="partners")
    shingle_sets = (
        array_intersect("shingles", "hub_shingles"),
        "shingles",
        "hub_shingles",
    )
    sizes = [size(shingles).cast("long") for shingles in shingle_sets]
    return pairs.filter(scheme.is_similar(*sizes)).select("a", "b")


def _filter_unresolved_members(
    candidates: DataFrame, scheme: MinHash, block_documents: int, store: Store
) -> DataFrame:
    """Return bucket members, pruning those in oversized buckets that cannot match another group."""
    large_bucket_docs = candidates.filter(col("largest_bucket") > block_documents)
    group_shingles = store(
        large_bucket_docs.select(
            "group", explode("shingles").alias("shingle")
        ).distinct()
    )
    frequencies = group_shingles.groupBy("shingle").agg(
        F.min("group").alias("group"), count("*").alias("n")
    )
    exclusive_shingles = frequencies.filter("n = 1").select(
        "group", lit(-1).alias("shared")
    )
    shared_counts = group_shingles.select("group", lit(1).alias("shared")).unionByName(
        exclusive_shingles
    )
    shared_counts = store(
        shared_counts.groupBy("group").agg(F.sum("shared").alias("shared"))
    )

    members = candidates.select("doc_id", "group", "n_shingles", "buckets")
    members = lookup_join(members, shared_counts, ["group"], "left").select(
        "*", inline("buckets")
    )
    # Similarity upper bound: assume a match has all the group's shared shingles and minimal extras.
    max_overlap = least("shared", "n_shingles")
    can_match = scheme.is_similar(
        max_overlap, col("n_shingles"), greatest("smallest_set", max_overlap)
    )
    members = members.filter((col("members") <= block_documents) | can_match)
    return members.select("bucket", "doc_id", "group", "n_shingles")


def _assign_tiles(members: DataFrame, block_documents: int, store: Store) -> DataFrame:
    """Assign members to tiles so that every cross-group pair in a bucket shares a tile.

    Blocks of a bucket's largest group are numbered last and paired only with the remaining blocks.
    """
    load = greatest("n_shingles", lit(_BLOCK_SHINGLES // block_documents))
    groups = members.groupBy("bucket", "group").agg(
        F.sum(load).alias("load"), count("*").alias("members")
    )
    buckets = groups.groupBy("bucket").agg(
        F.max(struct("load", "group")).alias("largest"),
        F.sum("load").alias("load"),
        F.sum("members").alias("members"),
    )
    layouts = buckets.filter("load > largest.load").select(
        "bucket",
        "members",
        col("largest.group").alias("largest"),
        ceil((col("load") - col("largest.load")) / _BLOCK_SHINGLES).alias(
            "first_blocks"
        ),
        ceil(col("largest.load") / _BLOCK_SHINGLES).alias("last_blocks"),
    )
    members = lookup_join(members, store(layouts), ["bucket"], key_rows="members")
    n_other = col("first_blocks")
    n_largest = col("last_blocks")
    doc_hash = xxhash64("doc_id")
    in_largest = col("group") == col("largest")
    block = when(in_largest, n_other + pmod(doc_hash, n_largest)).otherwise(
        pmod(doc_hash, n_other)
    )
    paired_blocks = sequence(
        lit(0), when(in_largest, n_other).otherwise(n_other + n_largest) - 1
    )
    replicated = members.select(
        "*", block.alias("block"), explode(paired_blocks).alias("partner")
    )
    tile = xxhash64("bucket", least("block", "partner"), greatest("block", "partner"))
    return replicated.filter("block != partner").select(
        tile.alias("tile"), "doc_id", "group"
    )


def _find_edges_in_tiles(
    tiles: DataFrame, candidates: DataFrame, scheme: MinHash
) -> DataFrame:
    members = tiles.join(candidates.select("doc_id", "signature", "shingles"), "doc_id")
    members = members.repartition("tile").sortWithinPartitions("tile")
    return members.mapInArrow(partial(_compare_tiles, scheme), "a long, b long")


def _compare_tiles(
    scheme: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    columns = "tile", "group", "signature", "shingles"
    rows = (
        row
        for batch in batches
        for row in zip(
            *(batch[name].to_numpy(zero_copy_only=False) for name in columns)
        )
    )
    for _, tile_rows in groupby(rows, key=lambda row: row[0]):
        _, groups, signatures, shingle_sets = zip(*tile_rows)
        edges = list(
            _merge_groups(scheme, np.array(groups), np.array(signatures), shingle_sets)
        )
        if edges:
            yield pa.record_batch(list(np.array(edges).T), ["a", "b"])


def _merge_groups(
    scheme: MinHash,
    groups: np.ndarray,
    signatures: np.ndarray,
    shingle_sets: tuple[np.ndarray, ...],
) -> Iterator[tuple[int, int]]:
    """Compare each tile member with later members of other groups, yielding an edge per merge."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    min_estimate = scheme.least_estimate
    for i, doc_shingles in enumerate(shingle_sets[:-1]):
        candidates = i + np.flatnonzero(groups[i:] != groups[i])
        candidates = candidates[
            scheme.estimates(signatures[i], signatures[candidates]) >= min_estimate
        ]
        if not len(candidates):
            continue
        other_shingles = np.concatenate([shingle_sets[j] for j in candidates])
        is_shared = (
            doc_shingles.take(
                np.searchsorted(doc_shingles, other_shingles), mode="clip"
            )
            == other_shingles
        )
        matches = candidates[
            scheme.is_similar(
                run_sums(is_shared, sizes[candidates]),
                len(doc_shingles),
                sizes[candidates],
            )
        ]
        for group in set(groups[matches]):
            yield groups[i], group
            groups[groups == group] = groups[i]
