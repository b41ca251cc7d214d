"""Rating aggregations by restaurant, reviewer, location and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    min_by,
    month,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
    year,
)

from aftertaste.functions.ratings import NEGATIVE, POSITIVE, has_polarity
from aftertaste.functions.text import cleaned_length
from aftertaste.operators.joins import reduce_and_join
from aftertaste.operators.keys import deduplicate_reviews, sum_per_key
from aftertaste.operators.ordering import running_means, top_per_group
from aftertaste.operators.restaurants import join_businesses

# Placeholder for a rolled-up dimension in subtotal and grand total rows.
ALL = "ALL"

_DAILY_TOTALS = (
    "review_count",
    "positive_reviews",
    "negative_reviews",
    "star_count",
    "star_sum",
)


def build_scorecards(restaurants: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each restaurant's listed stars and review metrics, even if it has no reviews."""
    deduped = deduplicate_reviews(
        reviews, "business_id", "user_id", "stars", "review_date"
    )
    review_stats = deduped.groupBy("business_id").agg(
        count("*").alias("review_count"),
        count_distinct("user_id").alias("reviewer_count"),
        count_if(has_polarity(POSITIVE)).alias("positive_reviews"),
        count_if(has_polarity(NEGATIVE)).alias("negative_reviews"),
        avg("stars").alias("mean_review_star"),
        F.max("review_date").alias("last_review_date"),
    )
    listings = restaurants.select(
        "business_id", "category", col("stars").alias("avg_star")
    )
    count_cols = [
        "review_count",
        "reviewer_count",
        "positive_reviews",
        "negative_reviews",
    ]
    return listings.join(review_stats, "business_id", "left").fillna(0, count_cols)


def top_rated_restaurants(
    restaurants: DataFrame, reviews: DataFrame, k: int = 3, min_reviews: int = 5
) -> DataFrame:
    """Return the top ``k`` restaurants by average stars for each state and cuisine."""
    rated_reviews = deduplicate_reviews(
        reviews.filter(col("stars").isNotNull()), "business_id", "stars"
    )
    avg_ratings = rated_reviews.groupBy("business_id").agg(
        count("*").alias("review_count"), avg("stars").alias("average_stars")
    )
    eligible = avg_ratings.filter(col("review_count") >= min_reviews).join(
        restaurants.select("business_id", "state", "category"), "business_id"
    )
    order_by = [desc("average_stars"), desc("review_count"), "business_id"]
    return top_per_group(
        eligible, ["state", "category"], order_by, k, "restaurant_rank"
    ).select(
        "state",
        "category",
        "restaurant_rank",
        "business_id",
        "review_count",
        "average_stars",
    )


def state_cuisine_cube(restaurants: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate review volume, rating and length by state and cuisine, with all subtotals.

    A cube multiplies its input rows, so reviews are pre-aggregated per restaurant. Distinct
    reviewer counts are not additive across restaurants and use a separate scan that skips the text.
    """
    dimensions = restaurants.select("business_id", "state", "category")
    per_business = reviews.groupBy("business_id").agg(
        count("*").alias("reviews"),
        count("stars").alias("star_count"),
        F.sum("stars").alias("star_sum"),
        count("text").alias("text_count"),
        F.sum(cleaned_length("text")).alias("length_sum"),
    )
    user_reviews = reviews.select("business_id", "user_id").filter(
        col("user_id").isNotNull()
    )
    reviewers = (
        join_businesses(user_reviews, dimensions, "state", "category")
        .drop("business_id")
        .distinct()
    )
    reviewer_counts = _cube_by_state_and_cuisine(
        reviewers, count_distinct("user_id").alias("reviewer_count")
    )
    review_stats = _cube_by_state_and_cuisine(
        per_business.join(dimensions, "business_id"),
        F.sum("reviews").alias("review_count"),
        count("*").alias("restaurant_count"),
        try_divide(F.sum("star_sum"), F.sum("star_count")).alias("average_stars"),
        try_divide(F.sum("length_sum"), F.sum("text_count")).alias(
            "average_text_length"
        ),
    )
    # A cube over empty input returns no rows, but the grand total row must always be present.
    grand_total = reviews.sparkSession.range(1, numPartitions=1).select(
        lit(ALL).alias("state"), lit(ALL).alias("category")
    )
    count_cols = ["review_count", "restaurant_count", "reviewer_count"]
    avg_cols = ["average_stars", "average_text_length"]
    return (
        review_stats.unionByName(reviewer_counts, allowMissingColumns=True)
        .unionByName(grand_total, allowMissingColumns=True)
        .groupBy("state", "category")
        .agg(*[F.max(name).alias(name) for name in count_cols + avg_cols])
        .fillna(0, count_cols)
    )


def monthly_trend(
    restaurants: DataFrame, reviews: DataFrame, months: int = 3
) -> DataFrame:
    """Aggregate reviews by cuisine and month, with average stars over the trailing ``months``."""
    valid_reviews = reviews.filter(
        col("stars").isNotNull() & col("review_date").isNotNull()
    ).select(
        "business_id",
        "stars",
        trunc(to_date("review_date"), "month").alias("review_month"),
    )
    monthly = (
        join_businesses(valid_reviews, restaurants, "category")
        .groupBy("category", "review_month")
        .agg(
            count("*").alias("review_count"),
            F.sum("stars").alias("star_sum"),
            count_if(has_polarity(NEGATIVE)).alias("negative_reviews"),
        )
    )
    month_number = year("review_month") * 12 + month("review_month")
    window = (
        Window.partitionBy("category").orderBy(month_number).rangeBetween(1 - months, 0)
    )
    return monthly.select(
        "category",
        "review_month",
        "review_count",
        (col("star_sum") / col("review_count")).alias("average_stars"),
        (col("negative_reviews") / col("review_count")).alias("negative_share"),
        (F.sum("star_sum").over(window) / F.sum("review_count").over(window)).alias(
            "trailing_stars"
        ),
    )


def daily_totals(restaurants: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return total, positive and negative review counts and average stars per day and cuisine."""
    review_metrics = reviews.select(
        "business_id",
        to_date("review_date").alias("review_day"),
        lit(1).alias("review_count"),
        when(has_polarity(POSITIVE), 1).otherwise(0).alias("positive_reviews"),
        when(has_polarity(NEGATIVE), 1).otherwise(0).alias("negative_reviews"),
        col("stars").isNotNull().cast("int").alias("star_count"),
        col("stars").alias("star_sum"),
    )
    totals = reduce_and_join(
        review_metrics,
        restaurants.select("business_id", "category"),
        "business_id",
        lambda df, key: sum_per_key(df, ["review_day", key], _DAILY_TOTALS),
    )
    return merge_daily_totals(totals)


def merge_daily_totals(totals: DataFrame) -> DataFrame:
    """Sum :func:`daily_totals` rows by day and cuisine, and recompute the average stars."""
    summed = sum_per_key(totals, ["review_day", "category"], _DAILY_TOTALS)
    return summed.withColumn("average_stars", try_divide("star_sum", "star_count"))


def rating_history(reviews: DataFrame, recent: int = 20) -> DataFrame:
    """Return each business's average stars as of each review, both cumulative and over the last
    ``recent`` reviews.
    """
    valid_reviews = reviews.filter(
        col("business_id").isNotNull()
        & col("stars").isNotNull()
        & col("review_date").isNotNull()
    )
    deduped = deduplicate_reviews(valid_reviews, "business_id", "stars", "review_date")
    return running_means(
        deduped, "business_id", ["review_date", "review_id"], "stars", recent
    ).select(
        "review_id",
        "business_id",
        col("place").alias("review_number"),
        col("running_mean").alias("running_stars"),
        col("recent_mean").alias("recent_stars"),
    )


def profile_reviewers(restaurants: DataFrame, reviews: DataFrame) -> DataFrame:
    """Summarize each user's restaurant reviews: counts, average stars and length, top cuisine."""
    user_reviews = reviews.filter(col("user_id").isNotNull()).select(
        "review_id",
        "user_id",
        "business_id",
        "stars",
        cleaned_length("text").alias("length"),
    )
    joined = join_businesses(user_reviews, restaurants, "category")
    deduped = deduplicate_reviews(
        joined, "user_id", "business_id", "category", "stars", "length"
    )
    by_cuisine = deduped.groupBy("user_id", "category").agg(
        count("*").alias("reviews"),
        count_distinct("business_id").alias("restaurants"),
        count("stars").alias("star_count"),
        F.sum("stars").alias("star_sum"),
        count("length").alias("text_count"),
        F.sum("length").alias("length_sum"),
    )
    return by_cuisine.groupBy("user_id").agg(
        F.sum("reviews").alias("review_count"),
        F.sum("restaurants").alias("restaurant_count"),
        try_divide(F.sum("star_sum"), F.sum("star_count")).alias("average_stars"),
        try_divide(F.sum("length_sum"), F.sum("text_count")).alias(
            "average_text_length"
        ),
        min_by("category", struct(-col("reviews"), "category")).alias("top_category"),
    )


def _cube_by_state_and_cuisine(df: DataFrame, *measures: Column) -> DataFrame:
    return (
        df.cube("state", "category").agg(*measures).fillna(ALL, ["state", "category"])
    )
