"""Approximate aggregations that shuffle fixed-size sketches instead of raw values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    posexplode_outer,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from aftertaste.functions import text
from aftertaste.operators.lexicon import is_first_exploded_row
from aftertaste.operators.pairs import explode_pairs
from aftertaste.operators.ratings import ALL
from aftertaste.operators.restaurants import join_businesses
from aftertaste.operators.words import extract_bigrams

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14

# Keeps the quantile rank error below 0.1% with 99% confidence.
KLL_SIZE = 4_000

# Pre-merge each group's sketches in this many buckets, so that no single task receives a sketch
# from every upstream task.
MERGE_BUCKETS = 256


def estimate_cuisine_reach(restaurants: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count reviews exactly and estimate distinct reviewers and words, per cuisine and overall."""
    joined = join_businesses(reviews, restaurants, "category")
    tokens = joined.select(
        "category",
        "user_id",
        posexplode_outer(text.words("text")).alias("position", "word"),
    )
    partial_sketches = (
        _with_merge_bucket(tokens)
        .groupBy("category", "lane")
        .agg(
            count_if(is_first_exploded_row()).alias("reviews"),
            _distinct_sketch(when(is_first_exploded_row(), col("user_id"))).alias(
                "reviewers"
            ),
            _distinct_sketch(col("word")).alias("words"),
        )
    )
    measures = [
        coalesce(F.sum("reviews"), lit(0)).alias("review_count"),
        hll_sketch_estimate(hll_union_agg("reviewers")).alias("approx_reviewers"),
        hll_sketch_estimate(hll_union_agg("words")).alias("approx_words"),
    ]
    grand_total = partial_sketches.agg(lit(ALL).alias("category"), *measures)
    return partial_sketches.groupBy("category").agg(*measures).unionByName(grand_total)


def estimate_audience_overlap(restaurants: DataFrame, reviews: DataFrame) -> DataFrame:
    """Estimate the reviewer intersection and union sizes for each pair of cuisines."""
    user_reviews = reviews.select("business_id", "user_id").filter(
        col("user_id").isNotNull()
    )
    bucketed = _with_merge_bucket(
        join_businesses(user_reviews, restaurants, "category")
    )
    user_sketch = _distinct_sketch(col("user_id"))
    partial_sketches = bucketed.groupBy("category", "lane").agg(
        user_sketch.alias("users")
    )
    cuisine_sketches = partial_sketches.groupBy("category").agg(
        hll_union_agg("users").alias("users")
    )
    # The array holds one sketch per cuisine rule, regardless of data size.
    collected = cuisine_sketches.agg(
        sort_array(collect_list(struct("*"))).alias("cuisines")
    )
    size_a = hll_sketch_estimate("a.users")
    size_b = hll_sketch_estimate("b.users")
    union_size = hll_sketch_estimate(hll_union("a.users", "b.users"))
    intersection_size = greatest(
        least(size_a + size_b - union_size, size_a, size_b, union_size), lit(0)
    )
    return explode_pairs(collected, "cuisines", "a", "b").select(
        col("a.category").alias("category_a"),
        col("b.category").alias("category_b"),
        intersection_size.alias("approx_shared"),
        union_size.alias("approx_either"),
    )


def estimate_length_quantiles(reviews: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of cleaned text length per star rating."""
    bucketed = _with_merge_bucket(reviews.filter(col("text").isNotNull()))
    partial_sketches = bucketed.groupBy(col("stars").alias("review_star"), "lane").agg(
        kll_sketch_agg_bigint(text.cleaned_length("text"), KLL_SIZE).alias("lengths")
    )
    merged = kll_merge_agg_bigint("lengths", KLL_SIZE).alias("lengths")
    quantiles = [
        kll_sketch_get_quantile_bigint("lengths", lit(probability)).alias(name)
        for name, probability in {
            "p50_length": 0.5,
            "p90_length": 0.9,
            "p99_length": 0.99,
        }.items()
    ]
    count = kll_sketch_get_n_bigint("lengths").alias("text_count")
    return (
        partial_sketches.groupBy("review_star")
        .agg(merged)
        .select("review_star", count, *quantiles)
    )


def estimate_frequent_phrases(
    reviews: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find bigrams that account for at least ``1 / inverse_support`` of their polarity's bigrams.

    The sketch never undercounts, so there are no false negatives. It overcounts by less than half
    the threshold, so some bigrams just below the threshold may also be returned.
    """
    max_items_tracked = lit(10 * inverse_support)
    phrase = concat_ws(" ", "word", "next_word")
    partial_sketches = (
        _with_merge_bucket(extract_bigrams(reviews))
        .groupBy("polarity", "lane")
        .agg(
            call_function("approx_top_k_accumulate", phrase, max_items_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("phrases"),
        )
    )
    merged = partial_sketches.groupBy("polarity").agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("phrases").alias("total_phrases"),
    )
    top_phrases = call_function(
        "approx_top_k_estimate", col("sketch"), lit(2 * inverse_support)
    )
    estimates = merged.select(
        "polarity", inline(top_phrases).alias("phrase", "approx_count"), "total_phrases"
    )
    return estimates.filter(
        col("approx_count") * inverse_support >= col("total_phrases")
    )


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", spark_partition_id() % MERGE_BUCKETS)


def _distinct_sketch(value: Column) -> Column:
    # Hash the values first: the sketch ignores empty strings, and it also processes hashes faster.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_PRECISION)
