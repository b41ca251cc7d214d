"""Predict a restaurant's cuisine from its review text with a nearest-centroid classifier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    count,
    count_distinct,
    explode_outer,
    lit,
    log,
    log1p,
    max_by,
    pmod,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from aftertaste.functions.listings import (
    CUISINE_RULES,
    RESTAURANT_TAG,
    Rules,
    cuisine,
    has_tag,
)
from aftertaste.functions.ratings import in_training_split
from aftertaste.functions.text import all_words
from aftertaste.models.features import HASH_BUCKETS
from aftertaste.operators.joins import lookup_join
from aftertaste.operators.sizing import FIXED_TABLE_BYTES, use_small_partitions
from aftertaste.operators.term_counts import count_terms_per_business
from aftertaste.workspace import materialize


def suggest_cuisines(
    businesses: DataFrame,
    reviews: DataFrame,
    tag: str = RESTAURANT_TAG,
    rules: Rules = CUISINE_RULES,
) -> DataFrame:
    """Return a ``predicted_category`` for each reviewed restaurant outside the training set.

    The model is trained on half of the restaurants labelled by a rule. The other half is held out
    and returned with its ``known_category``, so that the predictions can be evaluated.

    Each restaurant is represented as a TF-IDF vector of its review words and assigned the cuisine
    whose centroid has the highest cosine similarity. Feature hashing bounds the size of the vectors
    and the model.
    """
    counts = _count_words(businesses.filter(has_tag(tag)), reviews, rules)
    is_training = col("trains")
    training = counts.filter(is_training)
    num_restaurants = count_distinct("business_id").alias("restaurants")
    class_counts = materialize(training.groupBy("known_category").agg(num_restaurants))
    labels = list(dict.fromkeys(label for _, label in rules))
    with use_small_partitions(reviews.sparkSession):
        model = materialize(_compute_centroids(training, class_counts, labels))

    candidates = [
        struct(
            F.sum(log1p("reviews") * col("weights")[index]).alias("similarity"),
            lit(label).alias("label"),
        )
        for index, label in enumerate(labels)
    ]
    nearest = (
        lookup_join(
            counts.filter(~is_training), model, ["bucket"], "left", FIXED_TABLE_BYTES
        )
        .groupBy("business_id", "known_category")
        .agg(array_max(array(*candidates)).alias("best"))
    )
    majority_class = class_counts.agg(
        max_by("known_category", struct("restaurants", "known_category"))
    )
    predicted = when(col("best.similarity") > 0, col("best.label"))
    return nearest.select(
        "business_id",
        "known_category",
        coalesce(predicted, majority_class.scalar()).alias("predicted_category"),
    )


def _count_words(restaurants: DataFrame, reviews: DataFrame, rules: Rules) -> DataFrame:
    """Count reviews per restaurant and word hash bucket. A null bucket means "no words"."""
    known_category = cuisine(rules)
    is_training = known_category.isNotNull() & in_training_split("business_id")
    buckets = transform(
        all_words("text"), lambda word: pmod(F.hash(word), HASH_BUCKETS)
    )

    def with_buckets(df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", explode_outer(array_distinct(buckets)))

    label_columns = known_category.alias("known_category"), is_training.alias("trains")
    return count_terms_per_business(
        restaurants, reviews, with_buckets, "reviews", *label_columns
    )


def _compute_centroids(
    training: DataFrame, class_counts: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Return each bucket's centroid weights multiplied by its IDF, in the order of ``labels``."""
    training = training.filter(col("bucket").isNotNull())
    num_docs = class_counts.agg(F.sum("restaurants")).scalar()
    doc_freq = training.groupBy("bucket").agg(count("*").alias("reach"))
    idf = materialize(
        doc_freq.withColumn("idf", log((num_docs + 1) / (col("reach") + 1)))
    )
    tf_idf = lookup_join(
        training, idf, ["bucket"], "inner", FIXED_TABLE_BYTES
    ).withColumn("weight", log1p("reviews") * col("idf"))
    class_sums = (
        _l2_normalize(tf_idf, "business_id")
        .groupBy("known_category", "bucket", "idf")
        .agg(F.sum("weight").alias("weight"))
    )
    scaled_weight = col("weight") * col("idf")
    weights = [
        F.sum(when(col("known_category") == label, scaled_weight)) for label in labels
    ]
    centroids = _l2_normalize(class_sums, "known_category")
    return centroids.groupBy("bucket").agg(array(*weights).alias("weights"))


def _l2_normalize(df: DataFrame, vector_key: str) -> DataFrame:
    norm = sqrt(
        F.sum(col("weight") * col("weight")).over(Window.partitionBy(vector_key))
    )
    return df.withColumn("weight", try_divide("weight", norm))
