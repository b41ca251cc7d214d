"""Test sequence packing against a best-fit reference that scans every bin."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from aftertaste.llm.packing import PackingConstraints, pack_documents
from tests.llm.support import EDGE_CASE_TEXTS, documents, words
from tests.support import collect_sorted_rows

RULES = PackingConstraints(
    100, max_sources=2, kept_apart=(("a", None), ("c", "c")), shard_pieces=400
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    sizes = rng.choices([1, 5, 5, 5, 20, 33, 50, 99, 100, 101, 260], k=600)
    clusters = rng.choices(["hot", "x", "y", None], [3, 1, 1, 5], k=600)
    sources = rng.choices(["a", "b", "c", None], [5, 2, 1, 1], k=600)
    rows = list(zip(range(600), ("w " * size for size in sizes), clusters, sources))
    rows += [(1000 + i, text, None, "b") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [*rows, rows[0], rows[0], (None, "no id", None, None)]


@pytest.fixture(scope="module")
def packed(spark, rows):
    return pack_documents(documents(spark, rows), RULES, cluster=col("lang"))


def can_pack_together(chunk, bin_chunks):
    sources = {other.source for other in bin_chunks}
    source_pairs = {(chunk.source, source) for source in sources}
    return (
        sum(other.length for other in bin_chunks) + chunk.length <= RULES.capacity
        and len(sources | {chunk.source}) <= RULES.max_sources
        and not any(
            pair in source_pairs or pair[::-1] in source_pairs
            for pair in RULES.kept_apart
        )
        and (
            chunk.cluster is None
            or all(other.cluster != chunk.cluster for other in bin_chunks)
        )
    )


def test_packs_every_word_once_and_splits_only_long_documents(packed, rows):
    expected, copy_counts = [], Counter()
    for doc_id, text, *_ in rows:
        size = len(words(text))
        spans = [
            (start, min(100, size - start)) for start in range(0, max(size, 1), 100)
        ]
        expected += [(doc_id, copy_counts[doc_id], *span) for span in spans]
        copy_counts[doc_id] += 1
    chunks = packed.collect()
    assert Counter((c.doc_id, c.copy, c.start, c.length) for c in chunks) == Counter(
        expected
    )
    assert all((chunk.bin_id is None) == (chunk.length == 0) for chunk in chunks)


def test_assigns_each_chunk_to_best_fit_eligible_bin(packed):
    shards = defaultdict(lambda: defaultdict(list))
    for chunk in packed.filter("length > 0").collect():
        bins = shards[chunk.bin_id >> 32]
        eligible_loads = [
            sum(c.length for c in bin_chunks)
            for bin_chunks in bins.values()
            if can_pack_together(chunk, bin_chunks)
        ]
        assert can_pack_together(chunk, bins[chunk.bin_id])
        assert (
            chunk.offset
            == sum(c.length for c in bins[chunk.bin_id])
            == max(eligible_loads, default=0)
        )
        bins[chunk.bin_id].append(chunk)
    assert len(shards) == 3


def test_result_is_independent_of_input_partitioning(spark, packed, rows):
    shuffled_df = documents(spark, rows[::-1]).repartition(3)
    assert collect_sorted_rows(
        pack_documents(shuffled_df, RULES, cluster=col("lang"))
    ) == collect_sorted_rows(packed)
