"""Write DataFrames to an Elasticsearch cluster through its Spark connector.

The connector JAR must be on the classpath, for example via ``--packages``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from aftertaste.sinks.documents import document_id

_ID_COLUMN = "doc_id"


@dataclass(frozen=True)
class SearchCluster:
    """Elasticsearch connection config. ``options`` holds extra connector settings, such as TLS."""

    host: str
    port: int = 9200
    wan_only: bool = True
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "org.elasticsearch.spark.sql"

    @classmethod
    def from_session(cls, spark: SparkSession) -> SearchCluster | None:
        """The cluster named by ``spark.es.nodes`` and ``spark.es.port``, if there is one."""
        host = spark.conf.get("spark.es.nodes", None)
        if not host:
            return None
        wan_only = spark.conf.get("spark.es.nodes.wan.only", "true").lower() == "true"
        return cls(host, int(spark.conf.get("spark.es.port", str(cls.port))), wan_only)

    @property
    def address(self) -> str:
        return f"{self.host}:{self.port}"

    def upsert(self, df: DataFrame, index: str, keys: Sequence[str]) -> None:
        """Upsert one document per key, creating the index if needed."""
        self._write(df, index, keys, "append")

    def replace(self, df: DataFrame, index: str, keys: Sequence[str]) -> None:
        """Truncate the index, then write one document per key. Creates the index if needed."""
        self._write(df, index, keys, "overwrite")

    def _write(self, df: DataFrame, index: str, keys: Sequence[str], mode: str) -> None:
        # Document IDs are derived from the keys, so task retries are idempotent.
        options = {
            "es.nodes": self.host,
            "es.port": self.port,
            "es.nodes.wan.only": self.wan_only,
            "es.index.auto.create": True,
            "es.write.operation": "upsert",
            "es.mapping.id": _ID_COLUMN,
            "es.mapping.exclude": _ID_COLUMN,
            "es.spark.dataframe.write.null": True,
            **self.options,
        }
        documents = df.withColumn(_ID_COLUMN, document_id(keys))
        documents.write.format(self.connector).options(**options).mode(mode).save(index)
