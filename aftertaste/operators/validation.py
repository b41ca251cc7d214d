"""Data quality checks and schema profiling for input data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    parse_json,
    schema_of_variant,
    sha2,
    struct,
    when,
)

from aftertaste.folders import join_path
from aftertaste.functions.json_fields import json_type
from aftertaste.functions.text import has_alphanumerics
from aftertaste.operators.joins import lookup_join
from aftertaste.sources.deliveries import with_parsed_record
from aftertaste.workspace import materialize, create_scratch_folder


def run_quality_checks(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return ``(check_name, checked_rows, failed_rows)`` for ten checks, scanning the text once."""
    failure_conditions = {
        "business_null": col("business_id").isNull(),
        "stars_null": col("stars").isNull(),
        "stars_odd": ~col("stars").isin(1, 2, 3, 4, 5),
        "text_null": col("text").isNull(),
        "text_unusable": ~has_alphanumerics("text"),
    }
    per_business = reviews.groupBy("business_id").agg(
        count("*").alias("reviews"),
        *[
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ],
    )
    listings = businesses.select(
        "business_id",
        lit(1).alias("listings"),
        col("state").isNull().alias("state_null"),
        col("categories").isNull().alias("categories_null"),
    )
    listing_count = col("listings")
    review_count = col("reviews")
    is_orphan = listing_count.isNull() & col("business_id").isNotNull()
    checks = array(
        _build_check_result("state_null", F.sum(listing_count), count_if("state_null")),
        _build_check_result(
            "categories_null", F.sum(listing_count), count_if("categories_null")
        ),
        _build_check_result(
            "unreviewed", F.sum(listing_count), count_if(review_count.isNull())
        ),
        _build_check_result(
            "orphan", F.sum(review_count), F.sum(when(is_orphan, review_count))
        ),
        *[
            _build_check_result(name, F.sum(review_count), F.sum(name))
            for name in failure_conditions
        ],
    )
    check_results = listings.join(per_business, "business_id", "full").agg(
        checks.alias("checks")
    )
    duplicate_check = _build_check_result(
        "repeated", count("*"), count("*") - count_distinct("review_id")
    )
    return check_results.union(reviews.agg(array(duplicate_check))).select(
        inline("checks")
    )


def discover_fields(lines: DataFrame, source_col: str) -> DataFrame:
    """Return every ``field_path`` and ``json_type`` per source in ``source_col``, at any nesting
    depth, with the count and share of JSON object lines that contain it.

    Lines are grouped by schema first, so only one sample of each schema is flattened.
    """
    schema_samples = materialize(
        with_parsed_record(lines)
        .groupBy(source_col, schema_of_variant("record").alias("shape"))
        .agg(count("record").alias("lines"), any_value("raw_line").alias("object"))
        .filter(col("lines") > 0)
        .select(source_col, sha2("shape", 256).alias("shape"), "lines", "object")
    )
    # A key "a.b" and a key "b" nested in "a" share a path. Deduplicate to count each line once.
    fields = _flatten_nested_fields(schema_samples).drop("object").distinct()
    counts = fields.groupBy(source_col, "field_path", "json_type").agg(
        F.sum("lines").alias("line_count")
    )
    totals = schema_samples.groupBy(source_col).agg(F.sum("lines").alias("all_lines"))
    share = col("line_count") / col("all_lines")
    return (
        lookup_join(counts, totals, [source_col])
        .withColumn("line_share", share)
        .drop("all_lines")
    )


def _flatten_nested_fields(schema_samples: DataFrame) -> DataFrame:
    """Flatten the JSON in ``object`` one level at a time until no nested objects remain."""
    spark = schema_samples.sparkSession
    folder = create_scratch_folder(spark)
    objects = schema_samples.withColumn("field_path", lit(None).cast("string"))
    level_paths: list[str] = []
    while not level_paths or not objects.isEmpty():
        fields = _explode_objects(objects)
        level_paths.append(join_path(folder, f"depth-{len(level_paths)}"))
        fields.write.parquet(level_paths[-1])
        level_fields = spark.read.schema(fields.schema).parquet(level_paths[-1])
        objects = level_fields.filter(col("json_type") == "object")
    return spark.read.schema(objects.schema).parquet(*level_paths)


def _explode_objects(objects: DataFrame) -> DataFrame:
    members = explode(parse_json("object").cast("map<string,variant>")).alias(
        "name", "value"
    )
    exploded = objects.select("*", members).withColumn("json_type", json_type("value"))
    return exploded.withColumns(
        {
            "field_path": concat_ws(".", "field_path", "name"),
            "object": when(col("json_type") == "object", col("value").cast("string")),
        }
    ).drop("name", "value")


def _build_check_result(name: str, checked_rows: Column, failed_rows: Column) -> Column:
    return struct(
        lit(name).alias("check_name"),
        coalesce(checked_rows, lit(0)).alias("checked_rows"),
        coalesce(failed_rows, lit(0)).alias("failed_rows"),
    )
