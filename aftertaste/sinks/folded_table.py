"""A Parquet table of partial aggregates that are appended by a stream and merged on read."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aftertaste.sinks.versions import Version, VersionedFolder

_Transform = Callable[[DataFrame], DataFrame]


class FoldedTable:
    """Stores a partial aggregate per micro-batch, so write cost scales with the batch size.

    ``combine`` reduces rows to one per key, preserving the columns. It must be associative and
    commutative, like sum, min, max or last-write-wins. ``finish`` transforms the combined rows into
    the final result. Every ``fan_in`` parts at one level are compacted into one part at the next
    level, so the part count and write amplification grow logarithmically with the batch count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: _Transform,
        finish: _Transform = lambda df: df,
        fan_in: int = 8,
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self._combine = combine
        self._finish = finish
        self._fan_in = fan_in

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch atomically. A replay of the last committed batch is skipped."""
        current = self.folder.latest()
        if current.source_version == batch_id:
            return
        if current.source_version is not None and current.source_version > batch_id:
            raise ValueError(
                f"{self.folder.path} is ahead of its stream. Was the checkpoint lost?"
            )
        df = self._combine(df)
        parts = [*current.parts, self._write(df)]
        batch_count = current.number + 1
        while batch_count % self._fan_in == 0:
            merged = self._combine(self._scan(df.schema, parts[-self._fan_in :]))
            parts[-self._fan_in :] = [self._write(merged)]
            batch_count //= self._fan_in
        details = {"schema": df.schema.jsonValue()}
        self.folder.publish(Version(current.number + 1, parts, batch_id, details))

    def read(self) -> DataFrame:
        """Read the current result. Later batches do not affect the returned DataFrame."""
        version = self.folder.published()
        df = self._scan(StructType.fromJson(version.details["schema"]), version.parts)
        return self._finish(self._combine(df))

    def _write(self, df: DataFrame) -> str:
        part = self.folder.new_part()
        df.write.parquet(self.folder.path_of(part))
        return part

    def _scan(self, schema: StructType, parts: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self.folder.path_of, parts))
