"""Skew-aware joins between a large DataFrame and a lookup table with one row per key.

Tables known to be small enough are broadcast. Others use a salted shuffle join: each hot key's rows
are split into shards, and its lookup row is replicated to every shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from aftertaste.functions.sql_text import quote_identifier
from aftertaste.operators.sizing import fits_broadcast
from aftertaste.workspace import cached, materialize

ROWS_PER_SHARD = 10_000
MAX_SHARDS = 100_000

# Salt only the most frequent keys to bound the size of the broadcast hot key list. Any other key
# accounts for less than 1/10,000 of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    broadcast_limit: int | None = None,
    key_rows: str | None = None,
) -> DataFrame:
    """Join ``rows`` to the lookup ``table``. ``how`` must be 'inner' or 'left'.

    ``broadcast_limit`` is in bytes and defaults to the session's broadcast threshold. If ``table``
    already has a column of row counts per key, pass its name as ``key_rows`` to save a scan.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    if fits_broadcast(table, broadcast_limit):
        return _broadcast_join(rows, table, on, how)
    return sharded_join(rows, table, on, how, key_rows=key_rows)


def sharded_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_shard: int = ROWS_PER_SHARD,
    key_rows: str | None = None,
) -> DataFrame:
    """Perform :func:`lookup_join` as a shuffle join with salted hot keys."""
    if how == "inner":
        rows = rows.dropna(subset=list(on))
    counts = (
        table.select(*on, col(key_rows).alias("_rows"))
        if key_rows
        else _counts(rows, on)
    )
    hot_keys = _hot_keys(counts, on, rows_per_shard)
    joined = _salt_rows(rows, hot_keys, on).join(
        _replicate(table, hot_keys, on), [*on, "_shard"], how
    )
    return joined.drop("_shard")


def with_shard(
    rows: DataFrame,
    on: Sequence[str],
    key_sizes: DataFrame,
    shard_size: int,
    hash_col: str,
) -> DataFrame:
    """Add a ``_shard`` salt for keys whose ``size`` in ``key_sizes`` exceeds ``shard_size``.

    The salt is null for keys that are not split.
    """
    hot_keys = _hot_keys(key_sizes.withColumnRenamed("size", "_rows"), on, shard_size)
    shard = when(col("_shards") > 1, pmod(xxhash64(hash_col), col("_shards")))
    return (
        _with_shard_count(rows, hot_keys, on)
        .withColumn("_shard", shard)
        .drop("_shards")
    )


def reduce_and_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    aggregate_fn: Callable[..., DataFrame],
    few_per_key: bool = True,
) -> DataFrame:
    """Aggregate the ``rows`` whose ``key`` is in ``table`` without shuffling the large raw rows.

    ``aggregate_fn(rows, *columns)`` must include ``columns`` in its grouping keys. A broadcastable
    table is joined first, which filters out unmatched rows early. Otherwise the table is joined to
    the per-key aggregates, so the caller must sum the result across keys. ``few_per_key`` means
    each key yields few aggregate rows regardless of its input size. If it is false, the aggregates
    are materialized and hot keys are salted.
    """
    if fits_broadcast(table):
        return aggregate_fn(
            _broadcast_join(rows, table, [key], "inner"), *table.drop(key).columns
        )
    if few_per_key:
        return aggregate_fn(rows, key).join(table, key).drop(key)
    return sharded_join(materialize(aggregate_fn(rows, key)), table, [key]).drop(key)


@contextmanager
def laid_out(table: DataFrame, key: str, partitions: int) -> Iterator[DataFrame]:
    """Cache a table partitioned and sorted by ``key``, so joins shuffle only the other side."""
    if fits_broadcast(table):
        yield table
        return
    with cached(
        table.repartition(partitions, key).sortWithinPartitions(key)
    ) as cached_df:
        cached_df.count()
        yield cached_df


@contextmanager
def repeated_lookup(
    rows: DataFrame, on: Sequence[str], like: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Prepare materialized ``rows`` for repeated joins; yield a function that joins a lookup table.

    Only the lookup tables are shuffled or broadcast per iteration. They must have the same keys as
    ``like``, which serves as a size proxy because Spark cannot estimate an iteration's output size.
    """
    if fits_broadcast(like):
        yield lambda table: _broadcast_join(rows, table, on, "inner")
        return
    hot_keys = materialize(_hot_keys(_counts(rows, on), on, ROWS_PER_SHARD))
    join_keys = [*on, "_shard"]
    with cached(
        _salt_rows(rows, hot_keys, on)
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
    ) as cached_df:
        # The planner only knows a cached DataFrame's partitioning once it has been materialized.
        cached_df.count()
        yield lambda table: cached_df.join(
            _replicate(table, hot_keys, on), join_keys
        ).drop("_shard")


def _broadcast_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    if not any(isinstance(rows.schema[key].dataType, StringType) for key in on):
        return rows.join(broadcast(table), list(on), how)
    # Spark probes a broadcast table several times faster with one integer key than with strings,
    # which matters when every word is looked up. The original keys are still compared, using
    # BETWEEN because an equality predicate would become part of the hash join key.
    probe_keys = [quote_identifier(key) for key in on]
    build_keys = [f"_key_{i}" for i in range(len(on))]
    conditions = [
        f"xxhash64({', '.join(probe_keys)}) = xxhash64({', '.join(build_keys)})"
    ]
    conditions += [
        f"{key} BETWEEN {build_key} AND {build_key}"
        for key, build_key in zip(probe_keys, build_keys)
    ]
    key_exprs = {
        build_key: col(key).cast(rows.schema[key].dataType)
        for key, build_key in zip(on, build_keys)
    }
    broadcast_df = broadcast(table.withColumns(key_exprs).drop(*on))
    joined = rows.join(broadcast_df, expr(" AND ".join(conditions)), how)
    return joined.select(
        *on, *[name for name in rows.columns + table.columns if name not in on]
    )


def _counts(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    return rows.groupBy(*on).agg(count("*").alias("_rows"))


def _hot_keys(counts: DataFrame, on: Sequence[str], rows_per_shard: int) -> DataFrame:
    skewed_keys = counts.filter(col("_rows") > rows_per_shard)
    top_keys = skewed_keys.orderBy(desc("_rows"), *on).limit(MAX_HOT_KEYS)
    num_shards = least(ceil(col("_rows") / rows_per_shard), lit(MAX_SHARDS))
    return top_keys.select(*on, num_shards.cast("int").alias("_shards"))


def _with_shard_count(rows: DataFrame, hot: DataFrame, on: Sequence[str]) -> DataFrame:
    return rows.join(broadcast(hot), list(on), "left").fillna(1, "_shards")


def _salt_rows(rows: DataFrame, hot: DataFrame, on: Sequence[str]) -> DataFrame:
    # Salt by input partition ID. Unlike a row hash, it also spreads exact duplicates, and unlike
    # a random number, it is deterministic across task retries.
    # Null keys never match in any shard, so spread them as widely as their input partitions.
    has_null_key = expr(" OR ".join(f"{quote_identifier(key)} IS NULL" for key in on))
    shard = spark_partition_id() % when(has_null_key, MAX_SHARDS).otherwise(
        col("_shards")
    )
    return _with_shard_count(rows, hot, on).withColumn("_shard", shard).drop("_shards")


def _replicate(table: DataFrame, hot: DataFrame, on: Sequence[str]) -> DataFrame:
    shard = explode(sequence(lit(0), col("_shards") - 1))
    return _with_shard_count(table, hot, on).withColumn("_shard", shard).drop("_shards")
