"""Size-based heuristics for broadcasting and partitioning."""

from __future__ import annotations

from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from aftertaste.workspace import session_settings

# Broadcast limit for word lists and model weights. Their size is independent of review volume,
# and broadcasting them avoids shuffling every token of every review.
FIXED_TABLE_BYTES = 64 * 1024**2

# Spark's minimum split size for file scans.
_SMALLEST_SPLIT_BYTES = 4 * 1024**2

_PARTITION_BYTES = 128 * 1024**2

_SMALL_TASK_BYTES = 16 * 1024**2


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's file-based size estimate without running a job; very large if unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(table: DataFrame, max_bytes: int | None = None) -> bool:
    """Check whether ``table`` fits in ``max_bytes`` (default: the session broadcast threshold)."""
    if max_bytes is None:
        max_bytes = _broadcast_threshold(table.sparkSession)
    return estimated_bytes(table) <= max_bytes


def vocabulary_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit for a vocabulary table with one row per distinct word.

    The vocabulary grows with review volume, so the limit follows the session's threshold. It is
    scaled up because the alternative is to shuffle every token.
    """
    return 8 * _broadcast_threshold(spark)


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate the partition count for a shuffle of ``rows`` that Spark cannot size automatically:
    at least one per core, scaling with data size up to ``spark.sql.shuffle.partitions``.
    """
    spark = rows.sparkSession
    target_partitions = estimated_bytes(rows) // _PARTITION_BYTES
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism, min(target_partitions, max_partitions)
    )


def estimate_task_count(spark: SparkSession, work: int, work_per_task: int) -> int:
    """Return the task count needed to average at most ``work_per_task`` per task, rounded up to a
    multiple of the core count.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(1, ceil(work / work_per_task / num_cores))


def use_small_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that reduces file scan and shuffle partition sizes.

    Spark sizes partitions by compressed bytes, but sorting word counts takes about 20x that space.
    """
    config_keys = [
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ]
    return session_settings(spark, dict.fromkeys(config_keys, str(_SMALL_TASK_BYTES)))


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive text processing.

    Large inputs are returned unchanged.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(rows) < num_cores * _SMALLEST_SPLIT_BYTES:
        return rows.repartition(num_cores)
    return rows


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jconf.autoBroadcastJoinThreshold()
