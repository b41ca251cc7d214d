"""Rankings and running aggregates that avoid moving a whole group or table into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    lead,
    least,
    lit,
    max_by,
    reverse,
    sort_array,
    spark_partition_id,
    struct,
)

from aftertaste.workspace import materialize


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark limits each group to ``k`` rows per task before the shuffle.
    """
    ranked = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked.filter(col(rank_col) <= k).withColumn(
        rank_col, col(rank_col).cast("long")
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Assign global row numbers from 1 by numbering each range partition and adding its offset."""
    window = Window.partitionBy("_slice").orderBy(*order_by)
    numbered = materialize(
        _partition_by_range(df, order_by).withColumn(
            rank_col, F.row_number().over(window)
        )
    )
    # Only one count per shuffle partition is collected, regardless of data size.
    row_counts = dict(numbered.groupBy("_slice").count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    offset = expr(f"array({', '.join(f'{count}L' for count in offsets)})[_slice]")
    return numbered.select(*df.columns, (offset + col(rank_col)).alias(rank_col))


def running_means(
    df: DataFrame, group_col: str, order_by: Sequence[str], value_col: str, recent: int
) -> DataFrame:
    """Add the row number within each group (``place``), the cumulative average of ``value_col``
    (``running_mean``), and its moving average over the last ``recent`` rows (``recent_mean``).
    ``group_col`` and ``value_col`` must not contain nulls.

    The data is evenly range-partitioned by its sort order, so a large group spans many partitions.
    Windows are computed per partition, then adjusted by the group's totals from earlier partitions.
    """
    if recent < 1:
        raise ValueError(f"recent must be at least 1, not {recent}")
    window = Window.partitionBy(group_col, "_slice").orderBy(*order_by)
    partials = materialize(
        _partition_by_range(df, [group_col, *order_by]).withColumns(
            {
                "_count": F.row_number().over(window),
                "_sum": F.sum(value_col).over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "_recent_sum": F.sum(value_col).over(window.rowsBetween(1 - recent, 0)),
                "_in_tail": lead(value_col, recent).over(window).isNull(),
            }
        )
    )
    offsets = _compute_partition_offsets(partials, group_col, value_col, recent)
    row_number = col("_count") + coalesce("_earlier_count", lit(0))
    running_sum = col("_sum") + coalesce("_earlier_sum", lit(0.0))
    preceding_values = F.slice(
        "_earlier_values", 1, greatest(recent - col("_count"), lit(0))
    )
    preceding_sum = aggregate(preceding_values, lit(0.0), lambda acc, x: acc + x)
    recent_sum = col("_recent_sum") + coalesce(preceding_sum, lit(0.0))
    return partials.join(broadcast(offsets), [group_col, "_slice"], "left").select(
        *df.columns,
        row_number.alias("place"),
        (running_sum / row_number).alias("running_mean"),
        (recent_sum / least(row_number, lit(recent))).alias("recent_mean"),
    )


def _partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())


def _compute_partition_offsets(
    partials: DataFrame, group_col: str, value_col: str, recent: int
) -> DataFrame:
    """Return each group's count, sum and latest values (newest first) from preceding partitions.

    Only the first and last group of a partition can cross its boundaries, so the result has at
    most two rows per shuffle partition.
    """
    boundary_groups = partials.groupBy("_slice").agg(
        array(F.min(group_col), F.max(group_col)).alias("_ends")
    )
    boundary_groups = boundary_groups.select(
        "_slice", explode("_ends").alias(group_col)
    )
    tail_rows = partials.filter("_in_tail").join(
        broadcast(boundary_groups), [group_col, "_slice"], "left_semi"
    )
    partition_totals = tail_rows.groupBy(group_col, "_slice").agg(
        F.max("_count").alias("_count"),
        max_by("_sum", "_count").alias("_sum"),
        sort_array(collect_list(struct("_count", value_col)))[value_col].alias("_tail"),
    )
    group_window = Window.partitionBy(group_col).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_tails = collect_list("_tail").over(group_window.rowsBetween(-recent, -1))
    return partition_totals.select(
        group_col,
        "_slice",
        F.sum("_count").over(preceding_window).alias("_earlier_count"),
        F.sum("_sum").over(preceding_window).alias("_earlier_sum"),
        F.slice(reverse(flatten(preceding_tails)), 1, recent).alias("_earlier_values"),
    )
