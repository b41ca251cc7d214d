"""Sketch-based estimates whose shuffle does not grow with reviewer, word or length cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aftertaste.operators import sketches
from aftertaste.operators.restaurants import select_restaurants
from aftertaste.operators.sizing import repartition_if_small
from aftertaste.sources.tables import Tables


def approx_cuisine_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewer and word counts, per cuisine and across all cuisines."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_cuisine_reach(
        select_restaurants(tables.businesses), repartition_if_small(tables.reviews)
    )


def approx_cuisine_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of reviewers shared by each pair of cuisines."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_audience_overlap(
        select_restaurants(tables.businesses), tables.reviews
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of review length for each star rating."""
    return sketches.estimate_length_quantiles(
        repartition_if_small(Tables(spark, data_dir).reviews)
    )


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the counts of the most frequent bigrams for each review polarity."""
    return sketches.estimate_frequent_phrases(
        repartition_if_small(Tables(spark, data_dir).reviews)
    )
