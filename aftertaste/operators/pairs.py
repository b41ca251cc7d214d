"""Generate co-occurrence pairs from an array column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, posexplode, sequence, size

# Maximum array elements per block. A task pairs each element of a block with all later elements.
_BLOCK_SIZE = 64


def explode_pairs(
    df: DataFrame, array_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Explode the sorted array ``array_col`` into one row per pair of elements, in array order.

    No join is needed, so the cost per row depends on its array length, not on the table size.
    That cost is quadratic, so long arrays are split into blocks and distributed across tasks.
    """
    block_starts = sequence(lit(1), size(array_col) - 1, lit(_BLOCK_SIZE))
    blocks = df.filter(size(array_col) > 1).withColumn("_start", explode(block_starts))
    suffixes = blocks.withColumn(
        array_col, F.slice(array_col, "_start", size(array_col))
    )
    repartitioned = suffixes.repartition(
        df.sparkSession.sparkContext.defaultParallelism
    )
    exploded = repartitioned.select(
        "*", posexplode(F.slice(array_col, 1, _BLOCK_SIZE)).alias("_index", first_col)
    )
    later_items = F.slice(array_col, col("_index") + 2, size(array_col))
    return exploded.withColumn(second_col, explode(later_items)).drop(
        array_col, "_start", "_index"
    )
