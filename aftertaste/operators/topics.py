"""Topic rankings, co-occurrence and clustering. A topic is one tag in a listing's categories."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, lit, try_divide

from aftertaste.functions.listings import topics
from aftertaste.operators.components import connected_components
from aftertaste.operators.joins import lookup_join
from aftertaste.operators.keys import sum_per_key
from aftertaste.operators.ordering import number_rows
from aftertaste.operators.pairs import explode_pairs
from aftertaste.operators.restaurants import with_review_totals
from aftertaste.workspace import materialize, temporary_tables

_TOTALS = ("business_count", "review_count", "star_count", "star_sum")


def rank_topics(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each reviewed topic with its ``review_count`` and its ``topic_rank`` by that count."""
    reviewed = with_review_totals(businesses, reviews).filter(col("review_count") > 0)
    exploded = reviewed.select(explode(topics()).alias("topic"), "review_count")
    counts = exploded.groupBy("topic").agg(F.sum("review_count").alias("review_count"))
    return number_rows(counts, [desc("review_count"), "topic"], "topic_rank")


def count_topic_cooccurrences(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the business count, review count and average stars per co-occurring topic pair."""
    return _pair_totals(_topic_sets(businesses, reviews)).select(
        "topic_a",
        "topic_b",
        "business_count",
        "review_count",
        try_divide("star_sum", "star_count").alias("average_stars"),
    )


def group_into_families(
    businesses: DataFrame, reviews: DataFrame, min_jaccard: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Assign each topic to a ``family``, with that family's topic count and review count.

    Two topics share an edge if the Jaccard similarity of their business sets is at least
    ``min_jaccard``. A family is a connected component, named after its first topic in sort order.
    """
    topic_sets = materialize(_topic_sets(businesses, reviews))
    exploded = topic_sets.withColumn("topic", explode("topics"))
    topic_counts = materialize(
        exploded.groupBy("topic").agg(F.sum("business_count").alias("listings"))
    )
    edges = _build_similarity_edges(topic_sets, topic_counts, min_jaccard).selectExpr(
        "topic_a AS a", "topic_b AS b"
    )
    with temporary_tables(edges.sparkSession) as store:
        components = materialize(connected_components(edges, store))
    topic_roots = topic_counts.join(
        components.withColumnRenamed("node", "topic"), "topic", "left"
    )
    families = materialize(
        topic_roots.select("topic", coalesce("root", "topic").alias("family"))
    )

    # Deduplicate so that a listing with several topics in one family counts its reviews only once.
    family_reviews = lookup_join(exploded, families, ["topic"]).select(
        "topics", "family", "review_count"
    )
    contributions = family_reviews.distinct().unionByName(
        families, allowMissingColumns=True
    )
    totals = contributions.groupBy("family").agg(
        count("topic").alias("family_size"),
        F.sum("review_count").alias("family_reviews"),
    )
    enriched = lookup_join(families, materialize(totals), ["family"])
    return enriched.select("topic", "family", "family_size", "family_reviews")


def _topic_sets(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate totals per distinct topic set, so repeated sets are exploded into pairs once."""
    listings = with_review_totals(businesses, reviews).withColumns(
        {"topics": topics(), "business_count": lit(1)}
    )
    return sum_per_key(listings, ["topics"], _TOTALS)


def _pair_totals(topic_sets: DataFrame) -> DataFrame:
    pairs = explode_pairs(topic_sets, "topics", "topic_a", "topic_b")
    return sum_per_key(pairs, ["topic_a", "topic_b"], _TOTALS)


def _build_similarity_edges(
    topic_sets: DataFrame, topic_counts: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    pairs = _pair_totals(topic_sets).select("topic_a", "topic_b", "business_count")
    pairs = lookup_join(pairs, topic_counts.toDF("topic_a", "listings_a"), ["topic_a"])
    pairs = lookup_join(pairs, topic_counts.toDF("topic_b", "listings_b"), ["topic_b"])
    intersection_size = col("business_count")
    union_size = col("listings_a") + col("listings_b") - intersection_size
    return pairs.filter(
        intersection_size * min_jaccard.denominator
        >= union_size * min_jaccard.numerator
    )
