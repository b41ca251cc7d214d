"""Jobs that validate inputs, ingest deliveries and incrementally refresh stored results.

All jobs here that write are idempotent for a given ``output_dir``, even after an interrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aftertaste.folders import join_path
from aftertaste.incremental.ingest import ingest, screened
from aftertaste.incremental.merge import get_business_store, get_review_store
from aftertaste.incremental.refresh import Classifier, LengthReport, RestaurantCatalog
from aftertaste.models.evaluation import compare_models
from aftertaste.models.features import Featurizer, labelled, train_test_split
from aftertaste.operators.keys import latest_per_key
from aftertaste.operators.restaurants import category_changes, select_restaurants
from aftertaste.operators.sizing import repartition_if_small
from aftertaste.operators.validation import run_quality_checks, discover_fields
from aftertaste.sinks.keyed_table import KeyedTable
from aftertaste.sources.deliveries import ARRIVAL_ORDER, BUSINESS_FEED, REVIEW_FEED
from aftertaste.sources.tables import Tables
from aftertaste.workspace import resolve_output_folder

_LISTING = (
    "business_id",
    "business_name",
    "city",
    "state",
    "stars",
    "is_open",
    "categories",
)


def input_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quality issues in businesses and reviews that would silently drop or distort rows."""
    tables = Tables(spark, data_dir)
    return run_quality_checks(tables.businesses, tables.reviews)


def json_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in raw JSON lines, including new fields and type conflicts."""
    tables = Tables(spark, data_dir)
    business_lines, review_lines = (
        tables.read(name).withColumn("source_table", lit(name))
        for name in ("business_lines", "review_lines")
    )
    return discover_fields(
        repartition_if_small(business_lines.unionByName(review_lines)), "source_table"
    )


def review_json_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw review lines into a typed table and quarantine invalid lines."""
    lines = Tables(spark, data_dir).review_lines
    ingested = ingest(lines, REVIEW_FEED, resolve_output_folder(spark, output_dir))
    return ingested.select("line_id", "line_status", *REVIEW_FEED.schema.names)


def business_json_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw business lines, including nested fields, and quarantine invalid lines."""
    lines = Tables(spark, data_dir).business_lines
    return ingest(
        lines, BUSINESS_FEED, resolve_output_folder(spark, output_dir)
    ).select(
        "line_id",
        "line_status",
        *_LISTING,
        "attributes.price_range",
        "opening_hours.monday",
    )


def review_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and edited reviews into the store, keeping the last record received for each."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    store = get_review_store(spark, folder)
    store.start_from(tables.reviews.dropDuplicates(["review_id"]))
    with screened(tables.review_lines, REVIEW_FEED, folder) as records:
        store.merge(records)
    return store.table.read().select(
        "review_id",
        "user_id",
        "business_id",
        "stars",
        "text",
        "review_date",
        "merge_action",
    )


def business_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert full and partial business records, updating only the fields present in each."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    store = get_business_store(spark, folder)
    store.start_from(tables.businesses)
    with screened(
        tables.business_lines, BUSINESS_FEED, folder, "named_fields"
    ) as records:
        store.merge(records)
    return store.table.read().select(*_LISTING, "merge_action")


def business_index_replace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the business index with the latest record for each business in a delivery."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    index = KeyedTable(spark, join_path(folder, "business_index"), ["business_id"])
    if not index.exists():
        index.replace(tables.businesses, assume_unique=True)
    with screened(tables.business_lines, BUSINESS_FEED, folder) as records:
        index.replace(
            latest_per_key(records, index.keys, ARRIVAL_ORDER), assume_unique=True
        )
    return index.read().select(
        "business_id", "line_id", "business_name", "state", "stars", "categories"
    )


def text_length_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the published length report with new and edited reviews."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    lengths = LengthReport(spark, folder, select_restaurants(tables.businesses))
    lengths.start_from(tables.reviews)
    with screened(tables.review_lines, REVIEW_FEED, folder) as records:
        lengths.apply(records)
    return lengths.report.read().drop("review_count")


def restaurant_catalog_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the restaurant catalog and report additions, removals and cuisine changes."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    catalog = RestaurantCatalog(spark, folder)
    catalog.start_from(tables.businesses)
    with screened(
        tables.business_lines, BUSINESS_FEED, folder, "named_fields"
    ) as records:
        catalog.apply(records)
    return category_changes(
        select_restaurants(tables.businesses), catalog.selection.read()
    )


def sentiment_model_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the saved classifier with new and edited reviews, and compare it with the original."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    classifier = Classifier(
        spark, folder, Featurizer.with_stop_words(tables.stop_words)
    )
    classifier.start_from(tables.reviews)
    baseline_model = classifier.first_model()
    with screened(tables.review_lines, REVIEW_FEED, folder) as records:
        classifier.apply(records)
    _, test = train_test_split(labelled(classifier.store.table.read()))
    return compare_models(
        {"stored": baseline_model, "refreshed": classifier.model()}, test
    )
