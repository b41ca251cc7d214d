"""Business ratings adjusted for reviewer bias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from aftertaste.operators.joins import repeated_lookup
from aftertaste.operators.keys import deduplicate_reviews
from aftertaste.workspace import iterate, materialize


def adjust_for_reviewer_bias(
    reviews: DataFrame, iterations: int = 10, damping: float = 5
) -> DataFrame:
    """Return each business's raw ``average_stars`` and bias-corrected ``adjusted_stars``.

    Stars are modelled as the global mean plus a business offset plus a user offset, fitted by
    alternating least squares. ``damping`` shrinks each offset towards 0, like adding that many
    reviews with zero residual. The adjusted rating is the global mean plus the business offset.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    valid_reviews = reviews.filter(
        col("user_id").isNotNull()
        & col("business_id").isNotNull()
        & col("stars").isNotNull()
    )
    pairs = materialize(
        deduplicate_reviews(valid_reviews, "user_id", "business_id", "stars")
        .groupBy("user_id", "business_id")
        .agg(count("*").alias("reviews"), F.sum("stars").alias("star_sum"))
    )
    mean_stars = F.sum("star_sum") / F.sum("reviews")
    global_mean = pairs.agg(coalesce(mean_stars, lit(0.0))).first()[0]
    expected_sum = col("reviews") * (global_mean + col("offset"))
    offset = (
        F.sum(col("star_sum") - expected_sum) / (F.sum("reviews") + damping)
    ).alias("offset")
    raw_ratings = materialize(
        pairs.groupBy("business_id").agg(
            F.sum("reviews").alias("review_count"), mean_stars.alias("average_stars")
        )
    )
    users = materialize(
        pairs.select("user_id").distinct().withColumn("offset", lit(0.0))
    )
    with (
        repeated_lookup(pairs, ["user_id"], like=users) as join_users,
        repeated_lookup(pairs, ["business_id"], like=raw_ratings) as join_businesses,
    ):

        def fit_business_offsets(user_offsets: DataFrame) -> DataFrame:
            return join_users(user_offsets).groupBy("business_id").agg(offset)

        def run_als_step(business_offsets: DataFrame) -> DataFrame:
            return fit_business_offsets(
                join_businesses(business_offsets).groupBy("user_id").agg(offset)
            )

        # Fit business offsets first. Skip the final user update, which cannot affect the result.
        businesses = iterate(fit_business_offsets(users), run_als_step, iterations - 1)
    adjusted_stars = (global_mean + col("offset")).alias("adjusted_stars")
    return raw_ratings.join(
        businesses.select("business_id", adjusted_stars), "business_id"
    )
