"""Review length statistics by star rating and cuisine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sqrt, try_divide, when

from aftertaste.functions.text import cleaned_length
from aftertaste.operators.joins import lookup_join, reduce_and_join
from aftertaste.operators.keys import adjust_sums, sum_per_key

LENGTH_KEYS = ("review_star", "category")
LENGTH_TOTALS = ("review_count", "text_count", "length_sum")


def review_lengths(
    reviews: DataFrame, restaurants: DataFrame, *keep_cols: str, how: str = "inner"
) -> DataFrame:
    """Return ``review_star``, ``category`` and cleaned ``text_length`` for each restaurant review.

    Lengths are computed before the join to avoid shuffling text. With ``how="left"``, reviews of
    other businesses are kept with a null category.
    """
    lengths = _measure_lengths(reviews, *keep_cols, "business_id")
    cuisines = restaurants.select("business_id", "category")
    return lookup_join(lengths, cuisines, ["business_id"], how).drop("business_id")


def length_totals(lengths: DataFrame) -> DataFrame:
    """Sum :func:`review_lengths` by star rating and cuisine. Totals, unlike means, are additive."""
    return _aggregate_lengths(lengths.filter(col("category").isNotNull()), "category")


def restaurant_length_totals(reviews: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Compute :func:`length_totals` directly from reviews, shuffling only per-business sums."""
    cuisines = restaurants.select("business_id", "category")
    totals = reduce_and_join(
        reviews,
        cuisines,
        "business_id",
        lambda df, group_col: _aggregate_lengths(
            _measure_lengths(df, group_col), group_col
        ),
    )
    return merge_totals(totals)


def merge_totals(totals: DataFrame) -> DataFrame:
    return sum_per_key(totals, LENGTH_KEYS, LENGTH_TOTALS)


def adjust_totals(totals: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """Add and subtract rows of :func:`review_lengths`, and drop the groups that become empty."""
    updated_totals = adjust_sums(
        totals, length_totals(added), length_totals(removed), LENGTH_KEYS
    )
    return updated_totals.filter(col("review_count") > 0)


def average_lengths(totals: DataFrame) -> DataFrame:
    """Compute ``average_text_length`` from totals. It is null for groups with no text."""
    average = try_divide("length_sum", "text_count").alias("average_text_length")
    return totals.select(*LENGTH_KEYS, "review_count", average)


def length_distribution(lengths: DataFrame) -> DataFrame:
    """Compute the exact min, max, median, p90 and standard deviation by star rating and cuisine.

    The statistics come from a histogram, which avoids sorting each group's reviews: a task
    processes one row per distinct length, regardless of review count.
    """
    length = col("text_length")
    frequency = col("frequency")
    histogram = lengths.groupBy(*LENGTH_KEYS, length).agg(
        count(length).alias("frequency")
    )
    group_window = Window.partitionBy(*LENGTH_KEYS)
    group_size = F.sum(frequency).over(group_window)
    cumulative_histogram = histogram.filter(frequency > 0).withColumns(
        {
            "size": group_size,
            "reached": F.sum(frequency).over(group_window.orderBy(length)),
            "deviation": length
            - F.sum(length * frequency).over(group_window) / group_size,
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("size") * percent, length))

    variance = F.sum(F.pow("deviation", 2) * frequency) / F.sum(frequency)
    return cumulative_histogram.groupBy(*LENGTH_KEYS).agg(
        F.sum(frequency).alias("text_count"),
        F.min(length).alias("min_length"),
        percentile(50).alias("median_length"),
        percentile(90).alias("p90_length"),
        F.max(length).alias("max_length"),
        sqrt(variance).alias("stddev_length"),
    )


def _measure_lengths(reviews: DataFrame, *keep_cols: str) -> DataFrame:
    stars = col("stars").alias("review_star")
    length = cleaned_length("text").alias("text_length")
    return reviews.select(*keep_cols, stars, length)


def _aggregate_lengths(lengths: DataFrame, group_col: str) -> DataFrame:
    return lengths.groupBy("review_star", group_col).agg(
        count("*").alias("review_count"),
        count("text_length").alias("text_count"),
        coalesce(F.sum("text_length"), lit(0)).alias("length_sum"),
    )
