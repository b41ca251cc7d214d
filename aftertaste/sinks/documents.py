"""Export rows as keyed JSON documents for bulk loading into a search index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, to_json

from aftertaste.folders import join_path
from aftertaste.sinks.versions import Version, VersionedFolder


def document_id(keys: Sequence[str]) -> Column:
    """Build a string ID from the key. Composite or null keys use JSON to avoid collisions."""
    json_key = to_json(struct(*keys), {"ignoreNullFields": "false"})
    return (
        coalesce(col(keys[0]).cast("string"), json_key) if len(keys) == 1 else json_key
    )


class DocumentExport:
    """A JSON Lines export in ``<directory>/<index>``, with one document per line::

        {"_index": "<index>", "_id": "<key>", "_source": {<the row, without its null fields>}}

    This is the format bulk loaders expect. Each export atomically replaces the previous one.
    """

    def __init__(self, spark: SparkSession, directory: str, index: str):
        self.spark = spark
        self.index = index
        self._folder = VersionedFolder(spark, join_path(directory, index))

    def replace(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Replace the export with ``df``, which must be unique on ``keys``."""
        documents = df.select(
            lit(self.index).alias("_index"),
            document_id(keys).alias("_id"),
            struct(*df.columns).alias("_source"),
        )
        next_version = self._folder.latest().number + 1
        part = self._folder.new_part()
        documents.write.json(self._folder.path_of(part), ignoreNullFields=True)
        self._folder.publish(Version(next_version, [part]))

    def files_path(self) -> str:
        """Return the data directory of the current export."""
        return self._folder.path_of(self._folder.published().parts[0])

    def read(self) -> DataFrame:
        """Read the current export as ``doc_id`` and ``document`` (a JSON string)."""
        documents = self.spark.read.json(
            self.files_path(), schema="_id string, _source string"
        )
        return documents.toDF("doc_id", "document")
