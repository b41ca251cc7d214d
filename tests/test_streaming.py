"""Tests for failure recovery and late-arriving data in streaming jobs."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from aftertaste.plans import analysis, analysis_sql, streams, streams_sql
from aftertaste.plans.sentiment import get_or_train_model_path
from aftertaste.sinks.folded_table import FoldedTable
from aftertaste.sources import schemas
from aftertaste.sources.tables import Tables
from aftertaste.streaming.replay import replay
from aftertaste.streaming.reviews import complaint_bursts, maintain_complaint_bursts
from aftertaste.streaming.runner import StreamTarget
from tests.support import (
    build_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    stopping_at,
)


@pytest.mark.parametrize(
    ("job", "stopped_table"),
    [
        (streams.stream_review_upsert, "latest_reviews"),
        (streams.stream_delivery_monitor, "delivery_health"),
        (streams.stream_text_length, "text_length"),
        (streams.stream_top_words, "positive_common_count"),
        (streams.stream_daily_ratings, "daily_ratings"),
        (streams.stream_complaint_bursts, "complaint_slots"),
    ],
)
def test_batch_retry_is_idempotent_after_failure_between_publish_and_checkpoint(
    spark, odd_dir, tmp_path, monkeypatch, job, stopped_table
):
    with (
        stopping_at(monkeypatch, stopped_table, 2, after_publishing=True),
        pytest.raises(StreamingQueryException, match="Stopped"),
    ):
        job(spark, odd_dir, tmp_path)
    reference_sql = getattr(streams_sql, job.__name__.upper())
    assert_matches_sql(job(spark, odd_dir, tmp_path), odd_dir, reference_sql)


def test_predictions_are_not_duplicated_after_lost_checkpoint_commit(
    spark, odd_dir, tmp_path
):
    model_path = get_or_train_model_path(Tables(spark, odd_dir), None)
    streams.stream_sentiment_scoring(spark, odd_dir, tmp_path, model_path)
    commits_dir = tmp_path / "checkpoints" / "predictions" / "commits"
    (commits_dir / "2").unlink()
    (commits_dir / ".2.crc").unlink()
    resumed_df = streams.stream_sentiment_scoring(spark, odd_dir, tmp_path, model_path)
    assert_matches_sql(resumed_df, odd_dir, streams_sql.STREAM_SENTIMENT_SCORING)


def test_aggregate_table_rejects_stale_batch_id(spark, tmp_path):
    table = FoldedTable(spark, tmp_path, lambda df: df.distinct())
    table.add(spark.range(1), 5)
    with pytest.raises(ValueError, match="ahead of its stream"):
        table.add(spark.range(1), 0)


def test_batch_reads_stored_rows_only_to_compact_parts_of_same_level(spark, tmp_path):
    parts_read = []

    def sum_by_key(df):
        parts_read.append(len({file.rpartition("/")[0] for file in df.inputFiles()}))
        return df.groupBy("key").sum("n").toDF("key", "n")

    table = FoldedTable(spark, tmp_path, sum_by_key, fan_in=2)
    for batch_id in (0, 1, 1, 2, 3, 4):
        table.add(
            spark.range(4, numPartitions=1).selectExpr("id % 2 AS key", "id AS n"),
            batch_id,
        )
    assert parts_read == [0, 0, 2, 0, 0, 2, 2, 0]
    assert len(table.folder.latest().parts) == 2
    assert_rows_equal(table.read(), [(0, 10), (1, 20)])


def test_batch_and_streaming_jobs_can_reuse_same_output_directory(
    spark, odd_dir, tmp_path
):
    analysis.text_length_report(spark, odd_dir, tmp_path, cuisines=["Thai"])
    stream_result_df = streams.stream_text_length(spark, odd_dir, tmp_path)
    assert_matches_sql(stream_result_df, odd_dir, streams_sql.STREAM_TEXT_LENGTH)
    batch_result_df = analysis.restaurant_review_analysis(spark, odd_dir, tmp_path)
    assert_matches_sql(
        batch_result_df, odd_dir, analysis_sql.RESTAURANT_REVIEW_ANALYSIS
    )


def test_late_review_merges_two_published_bursts(spark, tmp_path):
    start = datetime(2023, 1, 1)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_reviews(filename, days):
        base = {"business_id": "b", "stars": 1.0}
        rows = [
            base | {"review_id": str(n), "review_date": start + timedelta(n)}
            for n in days
        ]
        pq.write_table(build_arrow_table("reviews", rows), tmp_path / filename)
        (tmp_path / filename).rename(input_dir / filename)

    def make_burst(first_day, last_day, review_count):
        return (
            "b",
            start + timedelta(first_day),
            start + timedelta(last_day),
            review_count,
            1.0,
        )

    target = StreamTarget(spark, str(tmp_path / "out"), interval="100 milliseconds")
    stream_df = spark.readStream.schema(schemas.REVIEW).parquet(str(input_dir))
    query = maintain_complaint_bursts(stream_df, target)
    try:
        write_reviews("first.parquet", [1, 2, 3, 9, 10, 11])
        query.processAllAvailable()
        assert_rows_equal(
            complaint_bursts(target).read(), [make_burst(1, 3, 3), make_burst(9, 11, 3)]
        )
        write_reviews("late.parquet", [0, 6, 2, 15])
        query.processAllAvailable()
        assert_rows_equal(complaint_bursts(target).read(), [make_burst(0, 11, 8)])
        assert "rocksdb" in str(query.lastProgress["stateOperators"])
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_multi_file_table_is_replayed_in_place(spark, odd_dir, tmp_path):
    reviews_df = Tables(spark, odd_dir).reviews
    reviews_df.repartition(6).write.parquet(str(tmp_path / "reviews.parquet"))
    target = StreamTarget(spark, str(tmp_path / "out"))
    batch_sizes = []
    stream_df = replay(Tables(spark, str(tmp_path)), "reviews", target.folder)
    writer = stream_df.writeStream.foreachBatch(
        lambda df, _: batch_sizes.append(df.count())
    )
    target.start("sizes", writer).awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == reviews_df.count()
    assert not (tmp_path / "out" / "reviews_replay").exists()
