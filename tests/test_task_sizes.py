"""Tests that jobs with row fan-out scale partitions with input size without changing results.

All reviews in this module are synthetic.
"""

import re
from math import log

from aftertaste.models.cuisine import suggest_cuisines
from aftertaste.models.recommendations import recommend
from aftertaste.operators.words import distinctive_words
from tests.support import assert_rows_equal, get_physical_plan, table

TEXT_BYTES_PER_TASK = "aftertaste.operators.term_counts.TEXT_BYTES_PER_TASK"

DISH_BY_CUISINE = {"Thai": "curry", "Greek": "feta"}
BUSINESSES = [
    {
        "business_id": f"{cuisine}{n}",
        "categories": f"Restaurants, {cuisine}",
        "state": "CA",
        "city": cuisine,
    }
    for cuisine in DISH_BY_CUISINE
    for n in range(6)
]
REVIEWS = [
    {
        "review_id": f"{cuisine}{n}-{review_index}",
        "business_id": f"{cuisine}{n}",
        "user_id": f"u{n + review_index}",
        "text": f"The {dish}, the {dish} and dish{n}" if n < 5 else "?!",
    }
    for cuisine, dish in DISH_BY_CUISINE.items()
    for n in range(6)
    for review_index in range(1 if n else 60)
]
TEXT_BYTES = sum(len(review["text"]) for review in REVIEWS)


def input_dfs(spark):
    return table(spark, "businesses", BUSINESSES), table(
        spark, "reviews", REVIEWS + REVIEWS[:3]
    )


def get_max_shuffle_partitions(key, plans):
    """Return the largest partition count among the shuffles on ``key`` in ``plans``."""
    return max(
        map(int, re.findall(rf"hashpartitioning\({key}#[^)]*, (\d+)\)", "".join(plans)))
    )


def test_suggest_cuisines_scales_partitions_with_text_size(
    spark, written_plans, monkeypatch
):
    expected = suggest_cuisines(*input_dfs(spark)).collect()
    assert {row.predicted_category for row in expected} == set(DISH_BY_CUISINE)
    monkeypatch.setattr(TEXT_BYTES_PER_TASK, TEXT_BYTES // 12)
    assert_rows_equal(suggest_cuisines(*input_dfs(spark)), expected)
    assert get_max_shuffle_partitions("business_id", written_plans) >= 12


def test_recommend_scales_partitions_with_candidate_count(spark, monkeypatch):
    expected = recommend(*input_dfs(spark), k=3).collect()
    assert len(expected) == 60 * 3
    monkeypatch.setattr(
        "aftertaste.models.recommendations.PROPOSALS_PER_TASK", len(REVIEWS)
    )
    recommendations_df = recommend(*input_dfs(spark), k=3)
    assert (
        get_max_shuffle_partitions("user_id", [get_physical_plan(recommendations_df)])
        >= 12
    )
    assert_rows_equal(recommendations_df, expected)


def test_distinctive_words_scales_partitions_with_text_size(
    spark, written_plans, monkeypatch
):
    stop_words_df = table(spark, "stop_words", ["The", "and"])
    monkeypatch.setattr(TEXT_BYTES_PER_TASK, TEXT_BYTES // 12)
    expected = [
        (
            f"{cuisine}{n}",
            word,
            tf * num_reviews,
            tf * num_reviews * log(11 / (doc_freq + 1)),
            rank,
        )
        for cuisine, dish in DISH_BY_CUISINE.items()
        for n, num_reviews in enumerate([60, 1, 1, 1, 1])
        for word, tf, doc_freq, rank in [(f"dish{n}", 1, 2, 1), (dish, 2, 5, 2)]
    ]
    assert_rows_equal(distinctive_words(*input_dfs(spark), stop_words_df), expected)
    assert get_max_shuffle_partitions("business_id", written_plans) >= 12
