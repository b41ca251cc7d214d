"""Test scans and shuffles in physical plans when no table is small enough to broadcast."""

import re

import pytest

from aftertaste.plans import lexicon, ratings, restaurants, words
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("large_data_plans")


@pytest.fixture
def explained(spark, odd_dir, capsys):
    def explain(job):
        job(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffled_columns(plan):
    inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning", plan
    )
    assert inputs
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


@pytest.mark.parametrize(
    "job",
    [
        ratings.review_length_distribution,
        ratings.reviewer_profiles,
        lexicon.negation_aware_scores,
        lexicon.lexicon_star_agreement,
    ],
)
def test_text_columns_are_not_shuffled(explained, job):
    assert not get_shuffled_columns(explained(job)) & {"text", "words", "position"}


@pytest.mark.parametrize(
    "job",
    [
        restaurants.restaurant_selection_funnel,
        ratings.top_restaurants,
        ratings.monthly_cuisine_trend,
    ],
)
def test_rating_and_count_jobs_prune_text_column(explained, job):
    assert "text:string" not in explained(job)


def test_restaurant_filter_is_pushed_down_to_scan(explained):
    [filters] = re.findall(
        r"PushedFilters: (.*)", explained(restaurants.us_restaurants)
    )
    assert "In(state" in filters and "StringContains(categories,Restaurants)" in filters


@pytest.mark.parametrize(
    "job", [words.business_praise_and_complaints, ratings.top_restaurants]
)
def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(job(spark, odd_dir))
    )
