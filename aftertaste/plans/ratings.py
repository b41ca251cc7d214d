"""Rating and review length statistics by restaurant, reviewer, location and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aftertaste.folders import join_path
from aftertaste.models.reviewer_bias import adjust_for_reviewer_bias
from aftertaste.operators import ratings
from aftertaste.operators.lengths import length_distribution, review_lengths
from aftertaste.operators.nearby import compare_with_neighbours
from aftertaste.operators.restaurants import select_restaurants
from aftertaste.operators.sizing import repartition_if_small
from aftertaste.sinks.keyed_table import KeyedTable
from aftertaste.sources.tables import Tables
from aftertaste.workspace import resolve_output_folder


def state_cuisine_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish review volume, rating and length by state and cuisine; 'ALL' marks the subtotals."""
    tables = Tables(spark, data_dir)
    cube = ratings.state_cuisine_cube(
        select_restaurants(tables.businesses), repartition_if_small(tables.reviews)
    )
    path = join_path(
        resolve_output_folder(spark, output_dir), "state_cuisine_dashboard"
    )
    return KeyedTable(spark, path, ["state", "category"]).replace(cube)


def restaurant_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one scorecard per restaurant with its listed rating and review statistics."""
    tables = Tables(spark, data_dir)
    scorecards = ratings.build_scorecards(
        select_restaurants(tables.businesses), tables.reviews
    )
    path = join_path(resolve_output_folder(spark, output_dir), "restaurant_scorecard")
    scorecard_table = KeyedTable(spark, path, ["business_id"])
    scorecard_table.upsert(scorecards, assume_unique=True)
    return scorecard_table.read()


def top_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three top-rated restaurants with at least five reviews, per state and cuisine."""
    tables = Tables(spark, data_dir)
    return ratings.top_rated_restaurants(
        select_restaurants(tables.businesses), tables.reviews
    )


def nearby_competitor_ratings(
    spark: SparkSession, data_dir: str, radius_km: float = 5.0
) -> DataFrame:
    """Compare each restaurant's rating with same-cuisine competitors within ``radius_km``."""
    tables = Tables(spark, data_dir)
    return compare_with_neighbours(
        select_restaurants(tables.businesses), tables.reviews, radius_km
    )


def monthly_cuisine_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review volume, rating and share of negative reviews by cuisine and month."""
    tables = Tables(spark, data_dir)
    return ratings.monthly_trend(select_restaurants(tables.businesses), tables.reviews)


def business_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's cumulative and 20-review moving average rating at every review."""
    return ratings.rating_history(Tables(spark, data_dir).reviews)


def review_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distribution statistics for cleaned review length by rating and cuisine."""
    tables = Tables(spark, data_dir)
    restaurants = select_restaurants(tables.businesses)
    return length_distribution(
        review_lengths(repartition_if_small(tables.reviews), restaurants)
    )


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each restaurant reviewer's activity, average rating and most reviewed cuisine."""
    tables = Tables(spark, data_dir)
    return ratings.profile_reviewers(
        select_restaurants(tables.businesses), repartition_if_small(tables.reviews)
    )


def reviewer_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's rating adjusted for reviewer bias."""
    return adjust_for_reviewer_bias(Tables(spark, data_dir).reviews)
