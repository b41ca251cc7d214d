"""Tests for the size limit on Arrow batches passed to Python workers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from aftertaste.llm.tokens import SLICE_BYTES, limit_arrow_batch_size


def test_arrow_batch_limit_is_scoped_and_does_not_truncate_texts(spark):
    def measure_column_bytes(texts: pa.Array) -> pa.Array:
        return pa.array(np.full(len(texts), texts.nbytes))

    def measure_batch_bytes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def get_max_batch_sizes(num_rows, text_length):
        texts_df = spark.range(num_rows, numPartitions=1).selectExpr(
            f"rpad(string(id), {text_length}) AS text"
        )
        udf_sizes_df = texts_df.select(
            arrow_udf(measure_column_bytes, "long")("text").alias("size")
        )
        size_dfs = udf_sizes_df, texts_df.mapInArrow(measure_batch_bytes, "size long")
        return [df.select(F.max("size")).head()[0] for df in size_dfs]

    with limit_arrow_batch_size(spark):
        assert max(get_max_batch_sizes(2000, 10_000)) < 3 * SLICE_BYTES
        assert min(get_max_batch_sizes(2, 4 * SLICE_BYTES)) >= 4 * SLICE_BYTES
    assert min(get_max_batch_sizes(2000, 10_000)) > 3 * SLICE_BYTES
