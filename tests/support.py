"""Helpers for building small test tables and comparing results."""

import math
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from aftertaste.sinks.versions import VersionedFolder
from aftertaste.sources.tables import TABLE_SCHEMAS


def build_arrow_table(name, rows):
    """Build an Arrow table from dicts, or from strings for a word list. Missing columns are null."""
    records = [{"word": row} if isinstance(row, str) else row for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark, name, rows):
    return spark.createDataFrame(build_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir, **rows_by_table):
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            build_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB over the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_rows_equal(df, expected):
    """Assert that ``df`` has exactly the expected rows, in any order, within floating-point tolerance."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(df, data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_rows_equal(df, rows)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_at(monkeypatch, table_name, version, after_publishing=False):
    """Simulate a job failure just before or just after the given table version is published."""
    original_publish = VersionedFolder.publish

    def publish_or_stop(folder, new_version):
        should_stop = (
            folder.path.endswith(f"/{table_name}") and new_version.number == version
        )
        if after_publishing or not should_stop:
            original_publish(folder, new_version)
        if should_stop:
            raise Stopped(table_name)

    with monkeypatch.context() as patch:
        patch.setattr(VersionedFolder, "publish", publish_or_stop)
        yield


def _sort_key(row):
    return [
        (
            (0,)
            if value is None
            else (1, round(value, 6) if isinstance(value, float) else value)
        )
        for value in row
    ]


def _is_close(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
