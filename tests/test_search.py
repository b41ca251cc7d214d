"""Tests for publishing to a search cluster, using a fake connector that records its writes."""

import json
from pathlib import Path

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from aftertaste.plans.analysis import search_cluster_publish
from aftertaste.plans.analysis_sql import RESTAURANT_REVIEW_ANALYSIS
from aftertaste.sinks.documents import document_id
from aftertaste.sinks.search import SearchCluster
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture
def recording_connector(spark):
    """Register a data source that writes one JSON file per index to the ``record_to`` directory."""

    class RowsCommitMessage(WriterCommitMessage):
        def __init__(self, rows):
            self.rows = rows

    class RecordingWriter(DataSourceWriter):
        def __init__(self, options, overwrite):
            self.call = {"options": dict(options), "overwrite": overwrite}

        def write(self, iterator):
            return RowsCommitMessage([row.asDict() for row in iterator])

        def commit(self, messages):
            call = {
                **self.call,
                "rows": [row for message in messages for row in message.rows],
            }
            Path(call["options"]["record_to"], call["options"]["path"]).write_text(
                json.dumps(call)
            )

    class RecordingConnector(DataSource):
        def writer(self, schema, overwrite):
            return RecordingWriter(self.options, overwrite)

    spark.dataSource.register(RecordingConnector)
    return RecordingConnector.name()


def test_upserts_text_lengths_and_overwrites_rankings(
    spark, odd_dir, tmp_path, recording_connector
):
    # Dummy host; the test never connects to it.
    cluster = SearchCluster(
        "search.invalid",
        9300,
        options={"record_to": str(tmp_path)},
        connector=recording_connector,
    )
    documents = search_cluster_publish(spark, odd_dir, cluster=cluster).collect()
    assert {row.sent_to for row in documents} == {"search.invalid:9300"}

    for index in ("text_length", "positive_common_count", "negative_common_count"):
        call = json.loads((tmp_path / index).read_text())
        assert call["overwrite"] == (index != "text_length")
        assert call["options"].items() >= {
            ("es.nodes", "search.invalid"),
            ("es.port", "9300"),
            ("es.index.auto.create", "true"),
            ("es.write.operation", "upsert"),
            ("es.mapping.id", "doc_id"),
        }
        exported_ids = [row.doc_id for row in documents if row.index_name == index]
        assert sorted(row["doc_id"] for row in call["rows"]) == sorted(
            set(exported_ids)
        )


def test_only_exports_documents_when_no_cluster_is_configured(spark, odd_dir):
    documents = search_cluster_publish(spark, odd_dir).collect()
    assert {row.sent_to for row in documents} == {None}
    exported = [
        {"index_name": row.index_name, **json.loads(row.document)} for row in documents
    ]
    columns, expected_rows = run_sql(odd_dir, RESTAURANT_REVIEW_ANALYSIS)
    assert len(exported) == len(expected_rows)
    for row in expected_rows:
        fields = {name: value for name, value in zip(columns, row) if value is not None}
        assert pytest.approx(fields) in exported


def test_reads_cluster_from_session_config(spark):
    assert SearchCluster.from_session(spark) is None
    session = spark.newSession()
    session.conf.set("spark.es.nodes", "search.invalid")
    session.conf.set("spark.es.port", "9300")
    assert SearchCluster.from_session(session) == SearchCluster("search.invalid", 9300)


def test_distinct_keys_produce_distinct_document_ids(spark):
    keys = [("a_b", "c"), ("a", "b_c"), (None, "a"), ("a", None), ("null", "a")]
    df = spark.createDataFrame(keys, "x string, y string")
    assert len(set(collect_sorted_rows(df.select(document_id(["x", "y"]))))) == 5
    assert len(set(collect_sorted_rows(df.select(document_id(["x"])))) - {(None,)}) == 4
