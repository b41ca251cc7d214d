"""Tests for parsing, merging and incremental refresh. All malformed lines are synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from aftertaste.incremental.ingest import get_quarantine_table, screened
from aftertaste.incremental.merge import get_business_store, get_review_store
from aftertaste.incremental.refresh import LengthReport
from aftertaste.models.sentiment import SentimentModel
from aftertaste.operators.restaurants import select_restaurants
from aftertaste.operators.validation import discover_fields
from aftertaste.plans import deliveries, deliveries_sql
from aftertaste.sources.deliveries import BUSINESS_FEED, REVIEW_FEED
from aftertaste.sources.tables import Tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows_equal,
    stopping_at,
    table,
)


def lines(spark, *raw_lines, first_id=0):
    metadata = {"file_name": "day.json", "received_at": datetime(2024, 1, 1)}
    rows = [
        {"line_id": line_id, "raw_line": line, **metadata}
        for line_id, line in enumerate(raw_lines, start=first_id)
    ]
    return table(spark, "review_lines", rows)


def test_parse_assigns_line_status(spark):
    valid = '{"review_id": "a"}'
    expected = {
        "ok": [
            valid,
            f" \t{valid}\r",
            '{"review_id": ""}',
            '{"review_id": "a", "x": 1, "x": 2}',
        ],
        "blank": ["", " \t"],
        "no_id": [
            "{}",
            '{"review_id": null}',
            '{"review_id": 7}',
            '{"Review_id": "a"}',
        ],
        "malformed": [
            *[valid + suffix for suffix in (valid, f",{valid}", "]", ",0]", " x", ",")],
            *[
                f'{valid[:-1]}, "x": {value}}}'
                for value in ("NaN", "01", "'b'", "1,", '"\t"')
            ],
            *[valid[:-1], f"[{valid}]", "null", "17", '"text"', "export interrupted"],
        ],
    }
    raw_lines = [line for group in expected.values() for line in group]
    parsed = REVIEW_FEED.parse(lines(spark, *raw_lines)).collect()
    assert {raw_lines[row.line_id]: row.line_status for row in parsed} == {
        line: status for status, group in expected.items() for line in group
    }
    assert all((row.review_id is None) == (row.line_status != "ok") for row in parsed)


def test_invalid_value_becomes_null_without_affecting_other_fields(spark):
    cases = [
        ("stars", "4", 4.0),
        ("stars", "4.5", 4.5),
        ("stars", "45e-1", 4.5),
        ("stars", '"4"', None),
        ("stars", "true", None),
        ("useful", "-3", -3),
        ("useful", "3.0", None),
        ("useful", "9223372036854775808", None),
        ("text", r'" é\n\"👍"', ' é\n"👍'),
        ("text", "17", None),
        ("text", '["a"]', None),
        ("review_date", '"2024-03-10 02:30:00"', datetime(2024, 3, 10, 2, 30)),
        ("review_date", '"2023-02-30 12:00:00"', None),
        ("review_date", '"2023-01-01 24:00:00"', None),
        ("review_date", '"0000-01-01 00:00:00"', None),
        ("review_date", '"2023-1-1 00:00:00"', None),
        ("review_date", '"2023-01-01T00:00:00"', None),
        ("review_date", r'"2023-01-01 00:00:00\n"', None),
    ]
    raw_lines = [
        f'{{"{name}": {value}, "review_id": "a", "cool": 1}}'
        for name, value, _ in cases
    ]
    for row in REVIEW_FEED.parse(lines(spark, *raw_lines)).collect():
        name, value, expected = cases[row.line_id]
        assert (row[name], row.review_id, row.cool) == (expected, "a", 1), value


def test_discovers_nested_fields_at_any_depth(spark):
    raw_lines = [
        '{"a": {"b": {"c": {}}}, "list": [{"x": 1}]}',
        '{"a.b": 1, "a": {"b": 2.5}}',
        "[]",
    ]
    assert_rows_equal(
        discover_fields(lines(spark, *raw_lines), "file_name").drop("file_name"),
        [
            ("a", "object", 2, 1.0),
            ("a.b", "object", 1, 0.5),
            ("a.b", "number", 1, 0.5),
            ("a.b.c", "object", 1, 0.5),
            ("list", "array", 1, 0.5),
        ],
    )


def test_ingest_is_idempotent(spark, odd_dir, tmp_path):
    deliveries.review_json_ingest(spark, odd_dir, tmp_path)
    rerun_df = deliveries.review_json_ingest(spark, odd_dir, tmp_path)
    assert_matches_sql(rerun_df, odd_dir, deliveries_sql.REVIEW_JSON_INGEST)
    invalid_sql = f"""
        SELECT line_id, file_name, received_at, line_status, raw_line
        FROM review_lines JOIN ({deliveries_sql.REVIEW_JSON_INGEST}) USING (line_id)
        WHERE line_status <> 'ok'"""
    assert_matches_sql(
        get_quarantine_table(spark, tmp_path, REVIEW_FEED).read(), odd_dir, invalid_sql
    )


def test_review_merge_handles_replayed_and_out_of_order_batches(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    store = get_review_store(spark, tmp_path)
    store.start_from(tables.reviews.dropDuplicates(["review_id"]))
    with screened(tables.review_lines, REVIEW_FEED, tmp_path) as records_df:
        for batch_id in (1, 0, 1):
            store.merge(records_df.filter(col("line_id") % 2 == batch_id))
    merged_df = store.table.read().drop("useful", "funny", "cool", "arrival")
    assert_matches_sql(merged_df, odd_dir, deliveries_sql.REVIEW_UPSERT)


def test_partial_updates_handle_replayed_and_out_of_order_batches(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    store = get_business_store(spark, tmp_path)
    store.start_from(tables.businesses)
    with screened(
        tables.business_lines, BUSINESS_FEED, tmp_path, "named_fields"
    ) as records_df:
        for batch_id in (1, 0, 1):
            change = store.merge(records_df.filter(col("line_id") % 2 == batch_id))
    assert change.written.isEmpty()
    merged_df = store.table.read().select(
        *"business_id business_name city state stars is_open categories merge_action".split()
    )
    assert_matches_sql(merged_df, odd_dir, deliveries_sql.BUSINESS_UPSERT)


def test_merge_creates_missing_table(spark, tmp_path):
    store = get_review_store(spark, tmp_path)
    store.merge(
        REVIEW_FEED.records(REVIEW_FEED.parse(lines(spark, '{"review_id": "a"}')))
    )
    assert_rows_equal(
        store.table.read().select("review_id", "merge_action"), [("a", "inserted")]
    )


def test_length_report_drops_groups_emptied_by_updates(spark, tmp_path):
    listing = {"business_id": "b", "state": "CA", "categories": "Thai, Restaurants"}
    review = {"review_id": "a", "business_id": "b", "stars": 1.0, "text": "cold"}
    restaurants_df = select_restaurants(table(spark, "businesses", [listing]))
    length_report = LengthReport(spark, tmp_path, restaurants_df)
    length_report.start_from(table(spark, "reviews", [review, review]))
    assert_rows_equal(length_report.report.read(), [(1.0, "Thai", 1, 4.0)])
    for line_id, update, expected in [
        (1, {"stars": None, "text": "warm!!"}, [(None, "Thai", 1, 4.0)]),
        (2, {"business_id": "elsewhere"}, []),
    ]:
        batch_df = lines(spark, json.dumps(review | update), first_id=line_id)
        length_report.apply(REVIEW_FEED.records(REVIEW_FEED.parse(batch_df)))
        assert_rows_equal(length_report.report.read(), expected)


@pytest.mark.parametrize(
    ("job", "stopped_table"),
    [
        (deliveries.business_index_replace, "business_index"),
        (deliveries.text_length_refresh, "text_length"),
        (deliveries.restaurant_catalog_refresh, "restaurants"),
    ],
)
def test_interrupted_job_completes_on_rerun(
    spark, odd_dir, tmp_path, monkeypatch, job, stopped_table
):
    with stopping_at(monkeypatch, stopped_table, 2), pytest.raises(Stopped):
        job(spark, odd_dir, tmp_path)
    reference_sql = getattr(deliveries_sql, job.__name__.upper())
    assert_matches_sql(job(spark, odd_dir, tmp_path), odd_dir, reference_sql)


def test_interrupted_model_refresh_keeps_previous_model(
    spark, odd_dir, tmp_path, monkeypatch
):
    with stopping_at(monkeypatch, "sentiment_model", 2), pytest.raises(Stopped):
        deliveries.sentiment_model_refresh(spark, odd_dir, tmp_path)
    stored_model = SentimentModel.load(spark, str(tmp_path / "sentiment_model"))
    result_df = deliveries.sentiment_model_refresh(spark, odd_dir, tmp_path)
    assert_matches_sql(result_df, odd_dir, deliveries_sql.SENTIMENT_MODEL_REFRESH)
    assert (
        result_df.filter("model_name = 'stored'").first().train_rows
        == stored_model.training_rows
    )


def test_model_refresh_is_idempotent_after_publish(
    spark, odd_dir, tmp_path, monkeypatch
):
    with (
        stopping_at(monkeypatch, "sentiment_model", 2, after_publishing=True),
        pytest.raises(Stopped),
    ):
        deliveries.sentiment_model_refresh(spark, odd_dir, tmp_path)
    for _ in range(2):
        result_df = deliveries.sentiment_model_refresh(spark, odd_dir, tmp_path)
        assert_matches_sql(result_df, odd_dir, deliveries_sql.SENTIMENT_MODEL_REFRESH)
