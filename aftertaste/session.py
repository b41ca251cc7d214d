"""SparkSession factory for the CLI. Library code always uses the caller's session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Unset options fall back to ``spark-submit`` and Spark defaults."""
    builder = SparkSession.builder.appName("aftertaste")
    builder = builder.config(map={**_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()
