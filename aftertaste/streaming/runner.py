"""Start streaming queries with common checkpoint, trigger and state store configuration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from aftertaste.folders import join_path
from aftertaste.workspace import session_settings

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Keep unbounded state on disk, and use changelog checkpointing to upload only the changes.
_LARGE_STATE_SETTINGS = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamTarget:
    """Output location, checkpoint location and run settings for a streaming job.

    Without a trigger ``interval``, such as "1 minute", the job processes all available data and
    stops. Restarting it with the same ``folder`` resumes from the checkpoint.

    ``partitions`` overrides the session's shuffle partition count. Spark never coalesces stateful
    partitions, and their count is fixed for the lifetime of the checkpoint.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    partitions: int | None = None

    def path(self, name: str) -> str:
        return join_path(self.folder, name)

    def start(
        self, name: str, writer: DataStreamWriter, large_state: bool = False
    ) -> StreamingQuery:
        """Start a query with its own checkpoint location.

        ``large_state`` selects the RocksDB state store, unless the session already sets a provider.
        """
        writer = writer.option(
            "checkpointLocation", join_path(self.folder, "checkpoints", name)
        )
        if self.interval:
            writer = writer.trigger(processingTime=self.interval)
        else:
            writer = writer.trigger(availableNow=True)
        settings = {}
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        if large_state and self.spark.conf.get(_STATE_STORE, None) is None:
            settings.update(_LARGE_STATE_SETTINGS)
        # A query copies the session config when it starts.
        with session_settings(self.spark, settings):
            return writer.start()
