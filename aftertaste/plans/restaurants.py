"""Restaurant selection, review joins and audits of the selection rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get_json_object

from aftertaste.functions.listings import CUISINE_RULES, REVISED_CUISINE_RULES, Rules
from aftertaste.operators.json_join import SUMMARY_COLUMNS, join_json_lines
from aftertaste.operators.keys import deduplicate_reviews
from aftertaste.operators.restaurants import (
    join_reviews,
    compare_rules,
    select_restaurants,
    selection_funnel,
    unclassified_tags,
    with_row_index,
)
from aftertaste.operators.sizing import repartition_if_small
from aftertaste.sinks.documents import DocumentExport
from aftertaste.sources.files import read_lines
from aftertaste.sources.tables import Tables
from aftertaste.workspace import resolve_output_folder


def us_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return US restaurants, each with one of 16 cuisine categories and a unique index."""
    restaurants = select_restaurants(Tables(spark, data_dir).businesses)
    columns = [
        "business_id",
        "business_name",
        "city",
        "state",
        "stars",
        "categories",
        "category",
    ]
    return with_row_index(restaurants.select(*columns))


def restaurant_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all US restaurant reviews, with listing and review ratings in separate columns."""
    tables = Tables(spark, data_dir)
    listing_columns = "business_id", "business_name", "state", "category", "stars"
    restaurants = select_restaurants(tables.businesses).select(*listing_columns)
    return join_reviews(restaurants, tables.reviews).select(
        "review_id",
        "business_id",
        "business_name",
        "state",
        "category",
        "avg_star",
        "review_star",
        "user_id",
        "review_date",
        "text",
    )


def join_json_files(
    spark: SparkSession, businesses_path: str, reviews_path: str
) -> DataFrame:
    """Join restaurants and reviews from JSON Lines files, with a column for every input field."""
    businesses, reviews = (
        read_lines(spark, path) for path in (businesses_path, reviews_path)
    )
    return join_json_lines(businesses, repartition_if_small(reviews))


def json_restaurant_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw restaurant and review JSON lines without a schema, preserving all fields."""
    tables = Tables(spark, data_dir)
    return join_json_lines(
        tables.business_lines, repartition_if_small(tables.review_lines)
    ).select(*SUMMARY_COLUMNS)


def review_document_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export deduplicated restaurant reviews as JSON documents for a search index."""
    fields = [
        "business_id",
        "business_name",
        "category",
        "text",
        "avg_star",
        "review_star",
    ]
    export = DocumentExport(
        spark, resolve_output_folder(spark, output_dir), "restaurant_reviews"
    )
    export.replace(
        deduplicate_reviews(restaurant_reviews(spark, data_dir), *fields), ["review_id"]
    )
    category = get_json_object("document", "$.category")
    return export.read().select("doc_id", category.alias("category"), "document")


def restaurant_selection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the businesses and reviews remaining after each restaurant selection filter."""
    tables = Tables(spark, data_dir)
    return selection_funnel(tables.businesses, tables.reviews)


def unclassified_restaurant_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags of US restaurants that match no cuisine rule, to identify missing rules."""
    tables = Tables(spark, data_dir)
    return unclassified_tags(tables.businesses, tables.reviews)


def cuisine_rule_change(
    spark: SparkSession,
    data_dir: str,
    old_rules: Rules = CUISINE_RULES,
    new_rules: Rules = REVISED_CUISINE_RULES,
) -> DataFrame:
    """Count restaurants and reviews by old and new cuisine to show the impact of a rule change."""
    tables = Tables(spark, data_dir)
    return compare_rules(tables.businesses, tables.reviews, old_rules, new_rules)
