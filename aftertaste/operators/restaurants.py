"""Select restaurants, join them to their reviews, and audit the selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from aftertaste.functions.listings import (
    CUISINE_RULES,
    RESTAURANT_TAG,
    US_STATES,
    Rules,
    cuisine,
    has_tag,
    in_states,
    topics,
)
from aftertaste.functions.sql_text import is_in
from aftertaste.operators.joins import lookup_join

NO_CUISINE = "none"


def select_restaurants(
    businesses: DataFrame,
    states: Sequence[str] = US_STATES,
    tag: str = RESTAURANT_TAG,
    rules: Rules = CUISINE_RULES,
) -> DataFrame:
    """Return businesses in ``states`` that have ``tag`` and match a rule, adding ``category``."""
    candidates = businesses.filter(in_states(states) & has_tag(tag))
    return candidates.withColumn("category", cuisine(rules)).filter(
        col("category").isNotNull()
    )


def filter_by_cuisine(df: DataFrame, cuisines: Sequence[str]) -> DataFrame:
    """Return the rows whose ``category`` is in ``cuisines``."""
    return df.filter(is_in("category", cuisines))


def with_row_index(df: DataFrame) -> DataFrame:
    """Add a unique ``index`` column. Values are not consecutive, which avoids a shuffle."""
    return df.withColumn("index", monotonically_increasing_id())


def join_businesses(
    df: DataFrame, businesses: DataFrame, *columns: Column | str
) -> DataFrame:
    """Inner join ``df`` to ``businesses`` on ``business_id``, adding the given business columns."""
    return lookup_join(df, businesses.select("business_id", *columns), ["business_id"])


def join_reviews(restaurants: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join reviews to their restaurants, keeping all columns from both sides.

    ``stars`` is renamed to ``avg_star`` for the listing and to ``review_star`` for the review.
    """
    return lookup_join(
        reviews.withColumnRenamed("stars", "review_star"),
        restaurants.withColumnRenamed("stars", "avg_star"),
        ["business_id"],
    )


def with_review_totals(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each business's ``review_count``, and the ``star_count`` and ``star_sum`` of its reviews.

    Reviews are aggregated before the join to avoid skew from heavily reviewed businesses.
    """
    totals = reviews.groupBy("business_id").agg(
        count("*").alias("review_count"),
        count("stars").alias("star_count"),
        F.sum("stars").alias("star_sum"),
    )
    joined = businesses.join(totals, "business_id", "left")
    return joined.fillna(0, ["review_count", "star_count"])


def selection_funnel(
    businesses: DataFrame,
    reviews: DataFrame,
    states: Sequence[str] = US_STATES,
    tag: str = RESTAURANT_TAG,
    rules: Rules = CUISINE_RULES,
) -> DataFrame:
    """Count the businesses and reviews remaining after each selection filter."""
    stage_filters = {
        "listed": lit(True),
        "us": in_states(states),
        "restaurant": in_states(states) & has_tag(tag),
        "cuisine": in_states(states) & has_tag(tag) & cuisine(rules).isNotNull(),
    }
    stage_counts = [
        struct(
            lit(stage).alias("stage"),
            count_if(condition).alias("business_count"),
            zeroifnull(F.sum(when(condition, col("review_count")))).alias(
                "review_count"
            ),
        )
        for stage, condition in stage_filters.items()
    ]
    funnel = with_review_totals(businesses, reviews).agg(
        array(*stage_counts).alias("stages")
    )
    return funnel.select(inline("stages"))


def unclassified_tags(
    businesses: DataFrame,
    reviews: DataFrame,
    states: Sequence[str] = US_STATES,
    tag: str = RESTAURANT_TAG,
    rules: Rules = CUISINE_RULES,
) -> DataFrame:
    """Count restaurants that match no rule, and their reviews, by each tag other than ``tag``."""
    unmatched = businesses.filter(
        in_states(states) & has_tag(tag) & cuisine(rules).isNull()
    )
    exploded = with_review_totals(unmatched, reviews).withColumn(
        "topic", explode(topics())
    )
    return _count_by(exploded.filter(col("topic") != tag), "topic")


def compare_rules(
    businesses: DataFrame,
    reviews: DataFrame,
    old_rules: Rules,
    new_rules: Rules,
    states: Sequence[str] = US_STATES,
    tag: str = RESTAURANT_TAG,
) -> DataFrame:
    """Count restaurants and reviews by their category under the old and new rules."""
    candidates = businesses.filter(in_states(states) & has_tag(tag)).select(
        "business_id",
        coalesce(cuisine(old_rules), lit(NO_CUISINE)).alias("old_category"),
        coalesce(cuisine(new_rules), lit(NO_CUISINE)).alias("new_category"),
    )
    return _count_by(
        with_review_totals(candidates, reviews), "old_category", "new_category"
    )


def category_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the businesses added, removed or recategorized between two restaurant selections."""
    old = before.select("business_id", col("category").alias("old_category"))
    new = after.select("business_id", col("category").alias("new_category"))
    joined = old.join(new, "business_id", "full")
    return joined.filter(~col("old_category").eqNullSafe(col("new_category")))


def _count_by(businesses: DataFrame, *group_cols: str) -> DataFrame:
    return businesses.groupBy(*group_cols).agg(
        count("*").alias("business_count"), F.sum("review_count").alias("review_count")
    )
