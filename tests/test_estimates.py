"""Compare estimates with exact values on stored tables and inputs that exceed sketch capacity."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, concat, lit, when

from aftertaste.operators import sketches
from aftertaste.plans import estimates, estimates_sql
from tests.support import run_sql


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_cuisine_reach(spark, data_dir):
    exact = {
        row[0]: row[1:]
        for row in run_sql(data_dir, estimates_sql.EXACT_CUISINE_REACH)[1]
    }
    estimated = estimates.approx_cuisine_reach(spark, data_dir).collect()
    assert sorted(row.category for row in estimated) == sorted(exact)
    for category, review_count, *distinct_counts in estimated:
        assert review_count == exact[category][0]
        assert distinct_counts == pytest.approx(exact[category][1:], rel=0.05, abs=2)


def test_audience_overlap(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in run_sql(data_dir, estimates_sql.EXACT_AUDIENCE_OVERLAP)[1]
    }
    estimated = estimates.approx_cuisine_audience_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimated) == sorted(exact)
    for row in estimated:
        overlap_size, union_size = exact[row[:2]]
        assert row[2:] == pytest.approx(
            (overlap_size, union_size), abs=max(2, 0.05 * union_size)
        )
        assert 0 <= row.approx_shared <= row.approx_either


def test_length_quantiles(spark, data_dir):
    exact = dict(run_sql(data_dir, estimates_sql.SORTED_LENGTHS)[1])
    estimated = estimates.approx_length_quantiles(spark, data_dir).collect()
    assert len(estimated) == len(exact)
    for stars, count, *quantiles in estimated:
        lengths = exact[stars]
        assert count == len(lengths) and quantiles == sorted(quantiles)
        for probability, length in zip((0.5, 0.9, 0.99), quantiles):
            first = bisect_left(lengths, length) + 1
            last = bisect_right(lengths, length)
            tolerance = 0.005 * count + 1
            assert (
                first <= last
                and first - tolerance <= probability * count <= last + tolerance
            )


def test_frequent_phrases(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in run_sql(data_dir, estimates_sql.EXACT_PHRASE_COUNTS)[1]
    }
    estimated = estimates.approx_frequent_phrases(spark, data_dir).collect()
    required_keys = {
        key for key, (count, total) in exact.items() if count >= total / 1000
    }
    assert required_keys <= {row[:2] for row in estimated}
    for row in estimated:
        count, total = exact[row[:2]]
        assert row.total_phrases == total and count >= total / 2000
        assert abs(row.approx_count - count) <= total / 2000


def test_frequent_phrases_with_high_cardinality_input(spark):
    row_id = col("id")
    text = (
        when(row_id % 1000 == 0, "just enough")
        .when(row_id % 2500 == 1, "too rare")
        .otherwise(concat(lit("once "), row_id.cast("string")))
    )
    df = spark.range(300_000, numPartitions=6).withColumns(
        {"stars": lit(5.0), "text": text}
    )
    [row] = sketches.estimate_frequent_phrases(df).collect()
    assert row.phrase == "just enough" and 300 <= row.approx_count <= 450


def test_overlap_of_large_audiences(spark):
    cuisines = [("a", "Greek"), ("b", "Thai")]
    restaurants_df = spark.createDataFrame(cuisines, ["business_id", "category"])
    greek_df = spark.range(0, 200_000).selectExpr(
        "'a' AS business_id", "string(id) AS user_id"
    )
    thai_df = spark.range(150_000, 300_000).selectExpr(
        "'b' AS business_id", "string(id) AS user_id"
    )
    [row] = sketches.estimate_audience_overlap(
        restaurants_df, greek_df.union(thai_df)
    ).collect()
    assert row[2:] == pytest.approx((50_000, 300_000), abs=15_000)
