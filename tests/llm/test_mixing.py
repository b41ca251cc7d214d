"""Test source mixing against a sort-based reference implementation."""

import random
from collections import Counter, defaultdict

import pytest

from aftertaste.llm.mixing import assign_cyclic_weights, plan_mix
from tests.llm.support import EDGE_CASE_TEXTS, documents, words
from tests.support import assert_rows_equal, get_physical_plan

BUDGETS = (0.3, 1.5, 2.5)
WEIGHTS = {"": 3.0, "Z": 1.0, "hot": 2.0, "mute": 3.0, "é": 1.0, None: 2.0}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = rng.choices(["hot", "Z", "é", "", None], [20, 6, 6, 1, 3], k=3000)
    rows = [
        (i, "w " * rng.randrange(60), None, source) for i, source in enumerate(sources)
    ]
    rows += [(5000 + i, text, None, "hot") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        (6000, None, None, "mute"),
        (None, "no id", None, "Z"),
        rows[0],
        rows[0],
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    corpus = documents(spark, rows)
    weights = assign_cyclic_weights(corpus, (3, 1, 2))
    assert_rows_equal(weights, WEIGHTS.items())
    return plan_mix(corpus, weights, BUDGETS)


def expected_targets(sizes, budget):
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * WEIGHTS[source] / sum(map(WEIGHTS.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_samples_hash_ordered_prefix_closest_to_each_source_target(mix, rows):
    sizes = Counter()
    sizes_by_hash = defaultdict(Counter)
    for _, text, _, source in rows:
        sizes[source] += len(words(text))
    for row in mix.sizes.collect():
        sizes_by_hash[row.source][row.hash] += row.size
    report = mix.report().collect()
    assert len(report) == len(rows) * len(BUDGETS)
    for budget in BUDGETS:
        for source, target in expected_targets(sizes, budget).items():
            source_rows = [
                row for row in report if (row.source, row.budget) == (source, budget)
            ]
            assert {row.source_size for row in source_rows} == {sizes[source]}
            assert source_rows[0].target == pytest.approx(target)
            assert all(
                row.taken == row.copies * row.size and row.copies <= 2
                for row in source_rows
            )
            prefix_sums = [0]
            for _, size in 2 * sorted(sizes_by_hash[source].items()):
                prefix_sums.append(prefix_sums[-1] + size)
            error = abs(sum(row.taken for row in source_rows) - target)
            assert error == pytest.approx(
                min(abs(total - target) for total in prefix_sums), abs=1e-6
            )


def test_smaller_mix_is_subset_of_larger_mix(mix):
    copies_by_doc = defaultdict(list)
    for row in sorted(mix.report().collect(), key=lambda row: row.budget):
        copies_by_doc[row.doc_id].append(row.copies)
    assert all(counts == sorted(counts) for counts in copies_by_doc.values())


def test_sampling_replicates_full_rows_without_python_udfs(spark, mix, rows):
    corpus = documents(spark, rows)
    sampled_df = mix.sample(corpus, 1.5)
    assert sampled_df.columns == corpus.columns and "Python" not in get_physical_plan(
        sampled_df
    )
    expected = Counter()
    for row in mix.report().filter("budget = 1.5").collect():
        expected[row.doc_id] += row.copies
    assert Counter(row.doc_id for row in sampled_df.collect()) == expected


def test_source_without_weight_is_not_sampled(spark):
    corpus = documents(spark, [(1, "a b", None, "wanted"), (2, "c d", None, "other")])
    weights = spark.sql("SELECT 'wanted' AS source, 1 AS weight")
    assert_rows_equal(
        plan_mix(corpus, weights).report().select("doc_id", "taken"), [(1, 4), (2, 0)]
    )
