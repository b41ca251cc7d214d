"""Test the core analysis and result publishing on a small handwritten dataset."""

import json

import pytest

from aftertaste.plans import analysis, lexicon, restaurants, topics, words
from aftertaste.plans.restaurants_sql import (
    RESTAURANT_REVIEWS,
    US_RESTAURANTS_WITHOUT_INDEX,
)
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
    stopping_at,
    write_tables,
)

BUSINESSES = [
    {"business_id": business_id, "state": state, "categories": categories}
    for business_id, state, categories in [
        ("b1", "CA", "Restaurants, Italian, American (New)"),
        ("b2", "FL", "Latin American, Mexican, Restaurants"),
        ("b3", "PA", "Thai, Restaurants"),
        ("b4", "AB", "Restaurants, Thai"),
        ("b5", "NV", None),
        ("b6", "TN", "Middle Eastern, Restaurants"),
        ("b7", "AZ", "Grocery, Mexican"),
        ("b8", "DC", "Restaurants, Greek"),
        ("b9", None, "Restaurants, French"),
    ]
]

# These reviews are synthetic.
REVIEWS = [
    {
        "review_id": str(review_id),
        "business_id": business_id,
        "stars": stars,
        "text": text,
    }
    for review_id, business_id, stars, text in [
        (1, "b1", 5.0, "Great, FRESH pasta!"),
        (2, "b2", 5.0, "Fresh fresh and top-notch"),
        (3, "b3", 5.0, "Not friendly but delicious"),
        (4, "b3", 4.0, "I cannot recommend it\nfriendly and clean"),
        (5, "b1", 3.0, "fresh but slow"),
        (6, "b3", 1.0, "Bad. Cold and slow, not very rude"),
        (7, "b2", 2.0, "Café was cold"),
        (8, "b3", 2.0, None),
        (9, "b6", 5.0, "delicious"),
        (10, "b0", 5.0, "fresh"),
        (11, "b1", 1.0, ""),
    ]
]

WORD_LISTS = {
    "positive_words": "great fresh top-notch friendly delicious recommend clean".split(),
    "negative_words": "bad cold slow rude".split(),
}

EXPECTED_TEXT_LENGTHS = [
    (1.0, "American", 0.0),
    (1.0, "Thai", 31.0),
    (2.0, "American", 12.0),
    (2.0, "Thai", None),
    (3.0, "American", 14.0),
    (4.0, "Thai", 40.0),
    (5.0, "American", 20.5),
    (5.0, "Thai", 26.0),
]
EXPECTED_POSITIVE_COUNTS = [("fresh", 3), ("clean", 1), ("delicious", 1)]
EXPECTED_NEGATIVE_COUNTS = [("cold", 2), ("rude", 1), ("slow", 1)]
EXPECTED_PUBLISHED_ROWS = [
    *[
        ("text_length", stars, cuisine, None, mean, None)
        for stars, cuisine, mean in EXPECTED_TEXT_LENGTHS
    ],
    *[
        ("positive_common_count", None, None, word, None, count)
        for word, count in EXPECTED_POSITIVE_COUNTS
    ],
    *[
        ("negative_common_count", None, None, word, None, count)
        for word, count in EXPECTED_NEGATIVE_COUNTS
    ],
]


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("example")
    return write_tables(data_dir, businesses=BUSINESSES, reviews=REVIEWS, **WORD_LISTS)


def test_analysis_rerun_recovers_from_failure(spark, example, tmp_path, monkeypatch):
    with stopping_at(monkeypatch, "positive_common_count", 1), pytest.raises(Stopped):
        analysis.restaurant_review_analysis(spark, example, tmp_path)
    assert_rows_equal(
        analysis.restaurant_review_analysis(spark, example, tmp_path),
        EXPECTED_PUBLISHED_ROWS,
    )


def test_length_report_preserves_cuisines_from_previous_runs(spark, example, tmp_path):
    thai_df = analysis.text_length_report(spark, example, tmp_path, cuisines=["Thai"])
    assert_rows_equal(
        thai_df, [row for row in EXPECTED_TEXT_LENGTHS if row[1] == "Thai"]
    )
    assert_rows_equal(
        analysis.text_length_report(spark, example, tmp_path, ["American"]),
        EXPECTED_TEXT_LENGTHS,
    )
    assert_rows_equal(
        analysis.text_length_report(spark, example, tmp_path), EXPECTED_TEXT_LENGTHS
    )


def test_word_ranking_overwrites_previous_run(spark, example, odd_dir, tmp_path):
    assert "stale" in dict(
        collect_sorted_rows(analysis.top_negative_words(spark, odd_dir, tmp_path))
    )
    assert_rows_equal(
        analysis.top_negative_words(spark, example, tmp_path), EXPECTED_NEGATIVE_COUNTS
    )


def test_topics_count_the_reviews_of_all_businesses(spark, example):
    ranked_df = (
        topics.review_topics(spark, example).orderBy("topic_rank").drop("topic_rank")
    )
    assert ranked_df.collect() == [
        ("Restaurants", 10),
        ("Thai", 4),
        ("American (New)", 3),
        ("Italian", 3),
        ("Latin American", 2),
        ("Mexican", 2),
        ("Middle Eastern", 1),
    ]


def test_lexicon_scores_apply_no_word_exclusions(spark, example):
    scores = lexicon.review_lexicon_scores(spark, example).collect()
    assert {
        int(row.review_id): (row.positive_hits, row.negative_hits) for row in scores
    } == {
        1: (2, 0),
        2: (2, 0),
        3: (1, 0),
        4: (1, 0),
        5: (1, 1),
        6: (0, 4),
        7: (0, 1),
        8: (0, 0),
        11: (0, 0),
    }


@pytest.mark.parametrize(
    "job",
    [
        restaurants.restaurant_reviews,
        topics.review_topics,
        lexicon.review_lexicon_scores,
    ],
)
def test_json_lines_and_parquet_inputs_produce_same_rows(spark, example, tmp_path, job):
    for name, rows in (("businesses", BUSINESSES), ("reviews", REVIEWS)):
        (tmp_path / f"{name}.json").write_text("\n".join(map(json.dumps, rows)))
    for name, entries in WORD_LISTS.items():
        (tmp_path / f"{name}.txt").write_text("\n".join(entries))
    assert collect_sorted_rows(job(spark, str(tmp_path))) == collect_sorted_rows(
        job(spark, example)
    )


def test_restaurants_get_a_unique_index(spark, odd_dir):
    restaurants_df = restaurants.us_restaurants(spark, odd_dir)
    assert_matches_sql(
        restaurants_df.drop("index"), odd_dir, US_RESTAURANTS_WITHOUT_INDEX
    )
    indexes = [row["index"] for row in restaurants_df.collect()]
    assert None not in indexes and len(set(indexes)) == len(indexes)


def test_preview_returns_ten_source_rows_with_cleaned_text(spark, example):
    preview_rows = words.review_preview(spark, example).collect()
    assert len({row.review_id for row in preview_rows}) == 10
    for row in preview_rows:
        fields = row.asDict()
        cleaned_text = fields.pop("cleaned_text")
        assert fields in REVIEWS
        assert cleaned_text == (
            row.text and row.text.translate(dict.fromkeys(map(ord, ",.!-é")))
        )


def test_document_export_is_idempotent_and_round_trips(spark, odd_dir, tmp_path):
    restaurants.review_document_export(spark, odd_dir, tmp_path)
    exported_rows = restaurants.review_document_export(
        spark, odd_dir, tmp_path
    ).collect()
    fields = (
        "review_id, business_id, business_name, category, text, avg_star, review_star"
    )
    columns, rows = run_sql(
        odd_dir, f"SELECT DISTINCT {fields} FROM ({RESTAURANT_REVIEWS})"
    )
    expected = {
        row[0]: {name: value for name, value in zip(columns, row) if value is not None}
        for row in rows
    }
    assert len(exported_rows) == len(expected)
    assert {row.doc_id: json.loads(row.document) for row in exported_rows} == expected
    assert all(
        row.category == expected[row.doc_id]["category"] for row in exported_rows
    )
