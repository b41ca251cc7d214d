"""Tests for KeyedTable upserts, overwrites and atomic commits."""

import pytest
from pyspark.errors import SparkRuntimeException

from aftertaste.sinks.keyed_table import KeyedTable
from aftertaste.sinks.versions import Version, VersionedFolder
from tests.support import Stopped, assert_rows_equal, stopping_at


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "key string, value int"
    ).coalesce(1)


@pytest.fixture
def stored(spark, tmp_path):
    return KeyedTable(spark, tmp_path / "stored", ["key"], max_change_sets=2)


def test_reading_missing_table_raises(stored):
    assert not stored.exists()
    with pytest.raises(FileNotFoundError):
        stored.read()


def test_upserts_match_dict_semantics_across_compaction(stored, rows):
    expected = {}
    for upserts, deletes in [
        ({"a": 1, "b": 2, None: 3, "": 4}, []),
        ({"a": None, "c": 5}, ["b", "a"]),
        ({None: 6, "b": 7}, ["c", "c", "absent"]),
        ({}, [None]),
        ({"c": 8}, []),
    ]:
        result_df = stored.upsert(
            rows(*upserts.items()), removing=rows(*[(k, 0) for k in deletes])
        )
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        assert_rows_equal(result_df, upserts.items())
        assert_rows_equal(stored.read(), expected.items())
        assert len(stored.folder.latest().parts) <= 3


def test_small_upserts_do_not_rewrite_large_snapshot(spark, stored, rows):
    stored.replace(
        spark.range(20_000).selectExpr("string(id) AS key", "int(id) AS value")
    )
    [snapshot] = stored.folder.latest().parts
    for step in range(3):
        stored.upsert(
            rows(("0", -step)), removing=rows((str(step + 1), 0)), source_version=step
        )
    assert (
        stored.folder.latest().parts[:-1] == [snapshot] and stored.source_version == 2
    )
    reopened_df = KeyedTable.open(spark, stored.folder.path).read()
    assert_rows_equal(reopened_df.filter("value < 5"), [("0", -2), ("4", 4)])


def test_replace_overwrites_rows_with_snapshot_isolation(stored, rows):
    stored.upsert(rows(("a", 1)))
    snapshot_df = stored.read()
    stored.replace(rows(("b", 2)))
    assert_rows_equal(stored.read(), [("b", 2)])
    assert_rows_equal(snapshot_df, [("a", 1)])


@pytest.mark.parametrize("write", [KeyedTable.upsert, KeyedTable.replace])
def test_failed_write_leaves_table_unchanged(stored, rows, monkeypatch, write):
    stored.replace(rows(("a", 1)), source_version=7)
    with stopping_at(monkeypatch, "stored", 2), pytest.raises(Stopped):
        write(stored, rows(("a", 2)), source_version=8)
    with pytest.raises(SparkRuntimeException, match="More than one row"):
        write(stored, rows(("b", 1), ("b", 2)))
    assert_rows_equal(stored.read(), [("a", 1)])
    assert stored.source_version == 7


def test_upsert_rejects_schema_or_key_mismatch(spark, stored, rows):
    stored.replace(rows(("a", 1)))
    with pytest.raises(ValueError, match="holds"):
        stored.upsert(rows(("a", 1)).withColumnRenamed("value", "other"))
    with pytest.raises(ValueError, match="keyed by"):
        KeyedTable(spark, stored.folder.path, ["value"]).upsert(rows(("a", 1)))


def test_publish_updates_latest_version_and_rejects_duplicates(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path)
    for version_number in range(1, 11):
        folder.publish(Version(version_number))
        assert folder.latest().number == version_number
    with pytest.raises(FileExistsError):
        folder.publish(Version(10, ["other"]))
    assert folder.latest() == Version(10)
