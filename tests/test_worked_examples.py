"""Tests against hand-computed results. All reviews and JSON records are synthetic."""

import json
import math
from datetime import date, datetime

import pytest

from aftertaste.models.evaluation import find_label_conflicts, metrics_by_label
from aftertaste.operators.lexicon import Lexicon
from aftertaste.operators.nearby import compare_with_neighbours
from aftertaste.plans import ratings, words
from aftertaste.plans.restaurants import join_json_files
from aftertaste.sources.tables import Tables
from tests.support import assert_rows_equal, table, write_tables

REVIEW_FIELDS = ("review_id", "business_id", "user_id", "stars", "text", "review_date")


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    businesses = [
        {"business_id": "a", "state": "CA", "categories": "Thai, Restaurants"},
        {"business_id": "b", "state": "TX", "categories": "Thai, Restaurants"},
        {"business_id": "shop", "state": "TX", "categories": "Grocery"},
    ]
    reviews = [
        ("1", "a", "u", 1.0, "Cold soup", datetime(2020, 11, 30, 23)),
        ("2", "b", "u", 2.0, "slow waiter", datetime(2020, 12, 1)),
        ("3", "a", "v", 2.0, "Slow soup, cold the", datetime(2021, 2, 1)),
        ("3", "a", "v", 2.0, "Slow soup, cold the", datetime(2021, 2, 1)),
        ("4", "shop", "w", 1.0, "slow till, not cold", datetime(2021, 3, 1)),
        ("5", "b", None, 5.0, "fresh soup", None),
        ("6", "b", "u", None, None, datetime(2021, 2, 2)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        businesses=businesses,
        reviews=[dict(zip(REVIEW_FIELDS, review)) for review in reviews],
        positive_words=["fresh"],
        negative_words=["cold", "slow"],
        stop_words=["The", "not"],
    )


def test_rising_complaints(spark, example):
    assert_rows_equal(
        words.rising_complaints(spark, example), [(2021, "slow", 1.0, 0.5, 1)]
    )


def test_customer_expectations(spark, example):
    assert_rows_equal(
        words.customer_expectations(spark, example),
        [
            ("negative", "soup", 3, "slow"),
            ("negative", "waiter", 1, "slow"),
            ("positive", "soup", 1, "fresh"),
        ],
    )


def test_business_keywords(spark, example):
    idf_one_doc = math.log(4 / 2)
    idf_two_docs = math.log(4 / 3)
    assert_rows_equal(
        words.business_keywords(spark, example),
        [
            ("a", "cold", 2, 2 * idf_two_docs, 1),
            ("a", "soup", 2, 2 * idf_two_docs, 2),
            ("a", "slow", 1, 0.0, 3),
            ("b", "fresh", 1, idf_one_doc, 1),
            ("b", "waiter", 1, idf_one_doc, 2),
            ("b", "soup", 1, idf_two_docs, 3),
            ("b", "slow", 1, 0.0, 4),
            ("shop", "till", 1, idf_one_doc, 1),
            ("shop", "cold", 1, idf_two_docs, 2),
            ("shop", "slow", 1, 0.0, 3),
        ],
    )


def test_monthly_cuisine_trend(spark, example):
    assert_rows_equal(
        ratings.monthly_cuisine_trend(spark, example),
        [
            ("Thai", date(2020, 11, 1), 1, 1.0, 1.0, 1.0),
            ("Thai", date(2020, 12, 1), 1, 2.0, 1.0, 1.5),
            ("Thai", date(2021, 2, 1), 2, 2.0, 1.0, 2.0),
        ],
    )


def test_state_cuisine_dashboard(spark, example):
    by_state = {
        "CA": (3, 1, 2, 5 / 3, 15.0),
        "TX": (3, 1, 1, 3.5, 10.5),
        "ALL": (6, 2, 2, 2.4, 13.2),
    }
    assert_rows_equal(
        ratings.state_cuisine_dashboard(spark, example),
        [
            (state, cuisine, *row)
            for state, row in by_state.items()
            for cuisine in ("Thai", "ALL")
        ],
    )


def test_label_metrics(spark):
    rows = [(1, 1.0)] * 3 + [(1, 0.0), (0, 0.0), (0, 1.0), (0, 1.0)]
    predictions_df = spark.createDataFrame(
        rows, "label int, prediction double"
    ).coalesce(1)
    expected = [(0, 3, 2, 1 / 2, 1 / 3, 2 / 5), (1, 4, 5, 3 / 5, 3 / 4, 2 / 3)]
    assert_rows_equal(metrics_by_label(predictions_df), expected)


def test_label_conflict_requires_both_model_and_lexicon_to_contradict_rating(
    spark, example
):
    rows = [
        ("both", "b", 5.0, "cold, slow but fresh", 0.0),
        ("praised", "b", 1.0, "fresh", 1.0),
        ("words only", "b", 5.0, "cold", 1.0),
        ("model only", "b", 5.0, "fresh cold", 0.0),
        ("no side", "b", 3.0, "cold", 0.0),
    ]
    schema = "review_id string, business_id string, stars double, text string, prediction double"
    tables = Tables(spark, example)
    lexicon = Lexicon.of(tables.positive_words, tables.negative_words)
    conflicts_df = find_label_conflicts(
        spark.createDataFrame(rows + rows[:1], schema).coalesce(1), lexicon
    )
    assert_rows_equal(
        conflicts_df, [("both", "b", 5.0, 1, 2), ("praised", "b", 1.0, 1, 0)]
    )


def test_finds_competitors_across_antimeridian_and_pole(spark):
    places = {
        "east": ("Thai", 0.0, 179.98, [4.0, 5.0]),
        "west": ("Thai", 0.0, -179.98, [3.0]),
        "twin": ("Thai", 0.0, -179.98, [3.0]),
        "beyond": ("Thai", 0.0, -179.97, [None]),
        "greek": ("Greek", 0.0, -179.98, [5.0]),
        "north": ("Thai", 89.99, 0.0, [1.0]),
        "over": ("Thai", 89.99, 180.0, [2.0]),
        "nowhere": ("Thai", 0.0, 180.01, [5.0]),
    }
    schema = "business_id string, category string, latitude double, longitude double"
    restaurants_df = spark.createDataFrame(
        [(name, *place[:3]) for name, place in places.items()], schema
    )
    reviews = [
        {"review_id": f"{name}{stars}", "business_id": name, "stars": stars}
        for name, place in places.items()
        for stars in place[3]
    ]
    assert_rows_equal(
        compare_with_neighbours(
            restaurants_df, table(spark, "reviews", reviews + reviews[:1])
        ),
        [
            ("east", "Thai", 4.5, 2, 3.0, 1),
            ("west", "Thai", 3.0, 2, 3.75, 2),
            ("twin", "Thai", 3.0, 2, 3.75, 2),
            ("beyond", "Thai", None, 2, 3.0, None),
            ("greek", "Greek", 5.0, 0, None, 1),
            ("north", "Thai", 1.0, 1, 2.0, 2),
            ("over", "Thai", 2.0, 1, 1.0, 1),
        ],
    )


def test_join_json_files_preserves_all_fields(spark, tmp_path):
    business = {
        "business_id": "b",
        "state": "CA",
        "categories": "Thai, Restaurants",
        "stars": 4,
    }
    business |= {"note": {"a b": [1, 2], "empty": {}, "none": None}}
    reviews = [
        {
            "business_id": "b",
            "review_id": "r",
            "stars": 2.5,
            "note": 7,
            "Note": "x",
            "a.b": True,
        },
        {"business_id": "b", "review_id": 3, "stars": "five", "note": "seven"},
    ]
    duplicate_keys = '{"business_id": "b", "state": "ON", ' + json.dumps(business)[1:]
    skipped = [
        "",
        "[1]",
        '{"business_id": 1}',
        '{"business_id": "b"} x',
        '{"business_id": "B"}',
    ]
    (tmp_path / "b.json").write_text(
        "\n".join([duplicate_keys, json.dumps(business), *skipped])
    )
    (tmp_path / "r.json").write_text("\n".join([*map(json.dumps, reviews), *skipped]))
    joined_df = join_json_files(
        spark, str(tmp_path / "b.json"), str(tmp_path / "r.json")
    )
    rows = sorted(joined_df.collect(), key=lambda row: row.review_id is None)

    expected = [("b", "r", "Thai", 4.0, 2.5)] * 2 + [("b", None, "Thai", 4.0, None)] * 2
    assert [row[:5] for row in rows] == expected
    assert [json.loads(row.review_fields) for row in rows[::2]] == reviews
    assert all(json.loads(row.business_fields) == business for row in rows)
    assert (
        rows[0].note["a b"] == [1, 2]
        and rows[0]["a.b"] is True
        and rows[0].review_Note == "x"
    )
    assert [row.review_review_note.toPython() for row in rows[::2]] == [7, "seven"]
