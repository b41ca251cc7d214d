"""Additional models trained on reviews. Each plan returns out-of-sample predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aftertaste.models.cuisine import suggest_cuisines
from aftertaste.models.features import Featurizer, labelled, train_test_split
from aftertaste.models.linear import (
    MAX_STARS,
    MIN_STARS,
    positive_probability,
    predict_stars,
)
from aftertaste.models.recommendations import recommend
from aftertaste.operators.keys import deduplicate_reviews
from aftertaste.operators.restaurants import select_restaurants
from aftertaste.sources.tables import Tables


def sentiment_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a review is positive, using a challenger model."""
    tables = Tables(spark, data_dir)
    train_df, test_df = train_test_split(
        deduplicate_reviews(labelled(tables.reviews), "label", "text")
    )
    featurizer = Featurizer.with_stop_words(tables.stop_words)
    return positive_probability(train_df, test_df, featurizer).drop("text")


def star_rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a review's star rating from its text, a finer measure than binary sentiment."""
    tables = Tables(spark, data_dir)
    valid_reviews = labelled(tables.reviews).filter(
        col("stars").between(MIN_STARS, MAX_STARS)
    )
    train_df, test_df = train_test_split(
        deduplicate_reviews(valid_reviews, "stars", "text")
    )
    predictions = predict_stars(
        train_df, test_df, Featurizer.with_stop_words(tables.stop_words)
    )
    return predictions.select(
        "review_id", col("stars").alias("review_star"), "predicted_stars"
    )


def cuisine_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a cuisine from review text for restaurants that match no cuisine rule."""
    tables = Tables(spark, data_dir)
    return suggest_cuisines(tables.businesses, tables.reviews)


def restaurant_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten restaurants to each reviewer, using a model fitted on the training split."""
    tables = Tables(spark, data_dir)
    return recommend(
        select_restaurants(tables.businesses), train_test_split(tables.reviews)[0]
    )
