"""Per-business term counts, with task sizes that stay bounded as review volume grows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, zeroifnull

from aftertaste.operators.joins import with_shard
from aftertaste.operators.keys import deduplicate_reviews, sum_per_key
from aftertaste.operators.restaurants import join_businesses
from aftertaste.operators.sizing import use_small_partitions, estimate_task_count
from aftertaste.workspace import materialize

TEXT_BYTES_PER_TASK = 24 * 1024**2

# Shards are hash-partitioned, so they must be much smaller than a task's input to balance the load.
_SHARDS_PER_TASK = 8


def count_terms_per_business(
    businesses: DataFrame,
    reviews: DataFrame,
    explode_terms: Callable[[DataFrame], DataFrame],
    count_col: str,
    *columns: Column | str,
) -> DataFrame:
    """Return materialized term counts (``count_col``) per business, along with its ``columns``.

    ``explode_terms`` must emit one copy of each row per term in its ``text``, with the term added
    as a column. Reviews are deduplicated, and those with null text are skipped.

    Reviews are partitioned by business, so most counts are final within one task. Only heavily
    reviewed businesses are sharded across tasks, and only their partial counts are shuffled again.
    """
    spark = reviews.sparkSession
    review_texts = reviews.filter(col("text").isNotNull()).select(
        "review_id", "business_id", "text"
    )
    with use_small_partitions(spark):
        text_bytes = F.sum(octet_length("text")).alias("size")
        text_sizes = materialize(review_texts.groupBy("business_id").agg(text_bytes))
        total_bytes = text_sizes.select(zeroifnull(F.sum("size"))).head()[0]
        num_tasks = estimate_task_count(spark, total_bytes, TEXT_BYTES_PER_TASK)

        joined = join_businesses(review_texts, businesses, *columns)
        deduped = deduplicate_reviews(joined, *joined.drop("review_id").columns)
        shard_size = TEXT_BYTES_PER_TASK // _SHARDS_PER_TASK
        sharded = with_shard(
            deduped, ["business_id"], text_sizes, shard_size, "review_id"
        )
        repartitioned = sharded.drop("review_id").repartition(
            num_tasks, "business_id", "_shard"
        )
        terms = explode_terms(repartitioned).drop("text")
        counts = materialize(
            terms.groupBy(*terms.columns).agg(count("*").alias(count_col))
        )

        is_unsharded = col("_shard").isNull()
        merged_counts = sum_per_key(
            counts.filter(~is_unsharded), terms.drop("_shard").columns, [count_col]
        )
        return (
            counts.filter(is_unsharded)
            .drop("_shard")
            .unionByName(materialize(merged_counts))
        )
