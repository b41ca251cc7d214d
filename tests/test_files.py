"""Tests for reading JSON Lines, word lists and in-memory text. The malformed line is synthetic."""

from datetime import datetime

import pytest

from aftertaste.sources import schemas
from aftertaste.sources.files import from_texts, read_json_lines, read_word_list
from tests.support import assert_rows_equal


@pytest.fixture
def file_of(tmp_path):
    def write_lines(*lines):
        (tmp_path / "lines").write_text("\n".join(lines), encoding="utf-8")
        return str(tmp_path / "lines")

    return write_lines


def test_parses_timestamps_with_and_without_fractional_seconds(spark, file_of):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 123456),
        datetime(2020, 1, 2, 3, 4, 5),
    ]
    path = file_of(*[f'{{"review_date": "{timestamp}"}}' for timestamp in timestamps])
    assert_rows_equal(
        read_json_lines(spark, path, schemas.REVIEW).select("review_date"),
        zip(timestamps),
    )


def test_schema_is_inferred_when_none_is_given(spark, file_of):
    df = read_json_lines(spark, file_of('{"stars": 4.5, "extra": "x"}'))
    assert df.dtypes == [("extra", "string"), ("stars", "double")]


def test_malformed_line_is_null_by_default_and_raises_in_strict_mode(spark, file_of):
    path = file_of('{"stars": 4}', '{"sta')
    assert_rows_equal(
        read_json_lines(spark, path, schemas.REVIEW).select("stars"), [(4.0,), (None,)]
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_json_lines(spark, path, schemas.REVIEW, strict=True).collect()


def test_word_lists_are_read_verbatim(spark, file_of):
    entries = ["fresh", "fresh", " Café ", "", "; a note"]
    assert_rows_equal(read_word_list(spark, file_of(*entries)), zip(entries))


def test_from_texts_assigns_sequential_ids(spark):
    assert from_texts(spark, ["b", None, "a"]).collect() == [
        (0, "b"),
        (1, None),
        (2, "a"),
    ]
    with pytest.raises(TypeError):
        from_texts(spark, "one text")
