"""A Parquet table with one row per key that can be upserted or replaced."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from aftertaste.operators.keys import latest_per_key, require_unique
from aftertaste.operators.sizing import estimated_bytes
from aftertaste.sinks.versions import Version, VersionedFolder

_VERSION = "_version"
_LIVE = "_live"

# Compaction only rewrites the snapshot once the changes reach this fraction of its size.
_COMPACTION_RATIO = 0.25


class KeyedTable:
    """A merge-on-read table stored as a snapshot plus subsequent change sets.

    An upsert writes only the incoming rows, so its cost scales with the change, not the table.
    Reads apply the changes to the snapshot. Once there are more than ``max_change_sets``, they are
    compacted into one, or into a new snapshot if they are large relative to the current one. Key
    comparisons are null-safe.

    A write fails if it contains duplicate keys. ``assume_unique`` skips that check, and its
    shuffle, for rows that are unique by construction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_change_sets: int = 16,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.max_change_sets = max_change_sets
        self.folder = VersionedFolder(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open an existing table using the key columns stored in its metadata."""
        return cls(
            spark, path, VersionedFolder(spark, path).published().details["keys"]
        )

    @property
    def version(self) -> int:
        """The version number, incremented on every write; 0 if the table does not exist."""
        return self.folder.latest().number

    @property
    def source_version(self) -> int | None:
        """The source offset recorded by the last write."""
        return self.folder.latest().source_version

    def exists(self) -> bool:
        return self.version > 0

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        version = self.folder.published()
        schema = self._stored_schema(version)
        snapshot_part, *change_parts = version.parts
        snapshot = self._scan(schema, [snapshot_part])
        if not change_parts:
            return snapshot
        changes = self._scan_changes(schema, change_parts)
        unchanged = self._match(snapshot, changes, "left_anti")
        if len(change_parts) > 1:
            changes = self._last_changes(changes)
        return unchanged.unionByName(changes.filter(_LIVE).drop(_VERSION, _LIVE))

    def read_matching(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``df``."""
        return self._match(self.read(), df, "left_semi")

    def replace(
        self,
        df: DataFrame,
        *,
        assume_unique: bool = False,
        source_version: int | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df``, creating it if needed, and return the stored rows."""
        next_version = self.version + 1
        part = self._write(df if assume_unique else require_unique(df, self.keys))
        details = {"keys": self.keys, "schema": df.schema.jsonValue()}
        self.folder.publish(Version(next_version, [part], source_version, details))
        return self._scan(df.schema, [part])

    def upsert(
        self,
        df: DataFrame,
        *,
        removing: DataFrame | None = None,
        assume_unique: bool = False,
        source_version: int | None = None,
    ) -> DataFrame:
        """Upsert ``df`` by key, creating the table if needed.

        Keys in ``removing`` are deleted in the same commit, unless they also appear in ``df``.
        Returns the upserted rows read from storage, so reusing them does not recompute ``df``.
        """
        current = self.folder.latest()
        if current.number == 0:
            return self.replace(
                df, assume_unique=assume_unique, source_version=source_version
            )
        self._require_same_shape(df, current)
        next_version = current.number + 1
        changes = df if assume_unique else require_unique(df, self.keys)
        changes = changes.withColumn(_LIVE, lit(True))
        if removing is not None:
            tombstones = removing.select(*self.keys, lit(False).alias(_LIVE))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        part = self._write(changes.withColumn(_VERSION, lit(next_version).cast("long")))
        parts = [*current.parts, part]
        self.folder.publish(
            Version(next_version, parts, source_version, current.details)
        )
        if len(parts) - 1 > self.max_change_sets:
            self.compact()
        return self._scan_changes(df.schema, [part]).filter(_LIVE).drop(_VERSION, _LIVE)

    def compact(self) -> None:
        """Compact the change sets to speed up reads, without changing the table's contents."""
        current = self.folder.published()
        schema = self._stored_schema(current)
        snapshot_part, *change_parts = current.parts
        if not change_parts:
            return
        changes = self._scan_changes(schema, change_parts)
        snapshot_bytes = estimated_bytes(self._scan(schema, [snapshot_part]))
        if estimated_bytes(changes) >= _COMPACTION_RATIO * snapshot_bytes:
            self.replace(
                self.read(), assume_unique=True, source_version=current.source_version
            )
            return
        parts = [snapshot_part, self._write(self._last_changes(changes))]
        self.folder.publish(
            dataclasses.replace(current, number=current.number + 1, parts=parts)
        )

    def _last_changes(self, changes: DataFrame) -> DataFrame:
        return latest_per_key(changes, self.keys, [_VERSION, _LIVE])

    def _write(self, df: DataFrame) -> str:
        part = self.folder.new_part()
        df.write.parquet(self.folder.path_of(part))
        return part

    def _scan(self, schema: StructType, parts: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self.folder.path_of, parts))

    def _scan_changes(self, schema: StructType, parts: Sequence[str]) -> DataFrame:
        change_schema = (
            StructType(list(schema)).add(_VERSION, "long").add(_LIVE, "boolean")
        )
        return self._scan(change_schema, parts)

    def _match(self, stored: DataFrame, other: DataFrame, how: str) -> DataFrame:
        join_cond = [
            col(f"stored.{key}").eqNullSafe(col(f"other.{key}")) for key in self.keys
        ]
        return stored.alias("stored").join(
            other.select(*self.keys).alias("other"), join_cond, how
        )

    def _stored_schema(self, version: Version) -> StructType:
        if version.details["keys"] != self.keys:
            raise ValueError(
                f"{self.folder.path} is keyed by {version.details['keys']}"
            )
        return StructType.fromJson(version.details["schema"])

    def _require_same_shape(self, df: DataFrame, current: Version) -> None:
        schema = self._stored_schema(current)
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{self.folder.path} holds {schema.simpleString()}, "
                f"but the rows are {df.schema.simpleString()}"
            )
