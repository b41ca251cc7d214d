"""Review statistics by business category tag, across all businesses and regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aftertaste.operators.topics import (
    group_into_families,
    count_topic_cooccurrences,
    rank_topics,
)
from aftertaste.sources.tables import Tables


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank listing tags by the total review count of their businesses."""
    tables = Tables(spark, data_dir)
    return rank_topics(tables.businesses, tables.reviews)


def topic_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring tag pairs with the review volume and rating of their businesses."""
    tables = Tables(spark, data_dir)
    return count_topic_cooccurrences(tables.businesses, tables.reviews)


def topic_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently co-occurring tags into families and count reviews per family."""
    tables = Tables(spark, data_dir)
    return group_into_families(tables.businesses, tables.reviews)
