"""Test jobs against their reference SQL and check invariants shared by all jobs."""

import importlib
import importlib.util
import re

import pytest
from pyspark.sql import DataFrameWriter

from aftertaste.models.aspects import ASPECT_SEEDS
from aftertaste.operators import joins, sizing
from aftertaste.plans.catalog import jobs, summary
from tests.support import assert_matches_sql, assert_rows_equal, get_physical_plan

JOBS = jobs()


def _get_reference_sql(name):
    module_name = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


JOBS_WITH_SQL = [name for name in JOBS if _get_reference_sql(name)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]

# These jobs need only a few metrics or word-list matches per review, so they must not shuffle text.
TEXT_AGGREGATION_JOBS = [
    "restaurant_review_analysis",
    "search_cluster_publish",
    "text_length_report",
    "top_positive_words",
    "top_negative_words",
    "review_topics",
    "review_lexicon_scores",
    "top_words_by_cuisine",
    "customer_expectations",
    "business_praise_and_complaints",
    "sentiment_train",
    "sentiment_predict",
    "stream_top_words",
    "stream_text_length",
    "stream_daily_ratings",
]

# Predicate pushdown copies a projection's expression into the filter. If one of these expressions
# appears in a filter, every review or line is processed more than once.
TEXT_PROCESSING_FILTER_PATTERN = re.compile(
    r"Filter [^\n]*((regexp_replace|lower)\(text|UDF\(|parseJson)"
)


@pytest.mark.parametrize("name", JOBS)
def test_job_on_edge_case_data(spark, odd_dir, written_plans, name):
    result_df = JOBS[name](spark, odd_dir)
    for plan in [*written_plans, get_physical_plan(result_df)]:
        assert not re.search("Python|CartesianProduct|BroadcastNestedLoopJoin", plan)
        assert not TEXT_PROCESSING_FILTER_PATTERN.search(plan)
    if name in JOBS_WITH_SQL:
        assert_matches_sql(result_df, odd_dir, _get_reference_sql(name))
    else:
        assert result_df.collect()


@pytest.mark.parametrize("name", [*TEXT_AGGREGATION_JOBS, "restaurant_reviews"])
def test_main_job_with_too_many_restaurants_to_broadcast(
    spark, odd_dir, large_data_plans, monkeypatch, name
):
    def get_shuffled_columns(df):
        plan = df._jdf.queryExecution().explainString(explain_mode)
        exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
        return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))

    def record_and_write(writer, *args, **kwargs):
        columns.update(get_shuffled_columns(writer._df))
        original_write(writer, *args, **kwargs)

    explain_mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
        "formatted"
    )
    columns, original_write = set(), DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    monkeypatch.setattr(sizing, "_SMALLEST_SPLIT_BYTES", 0)
    result_df = JOBS[name](spark, odd_dir)
    columns |= get_shuffled_columns(result_df)
    assert columns and (
        name not in TEXT_AGGREGATION_JOBS or not columns & {"text", "words"}
    )
    if name in JOBS_WITH_SQL:
        assert_matches_sql(result_df, odd_dir, _get_reference_sql(name))


@pytest.mark.thorough
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_with_broadcast_disabled(
    spark, sample_dir, large_data_plans, monkeypatch, name
):
    monkeypatch.setattr(joins, "fits_broadcast", lambda table, limit=None: False)
    assert_matches_sql(
        JOBS[name](spark, sample_dir), sample_dir, _get_reference_sql(name)
    )


@pytest.mark.thorough
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        JOBS[name](spark, empty_dir), empty_dir, _get_reference_sql(name)
    )


@pytest.mark.thorough
@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_reference_sql_runs_on_empty_tables(spark, empty_dir, name):
    seeds = [(word, aspect) for aspect, words in ASPECT_SEEDS.items() for word in words]
    seeds = [(*seed, None, None, None) for seed in seeds]
    expected = {"approx_cuisine_reach": [("ALL", 0, 0, 0)], "aspect_vocabulary": seeds}
    assert_rows_equal(JOBS[name](spark, empty_dir), expected.get(name, []))


def test_every_job_has_summary():
    assert all(summary(job).endswith(".") for job in JOBS.values())
