"""Replay a stored table as a stream to backfill a streaming job."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

from aftertaste.folders import join_path
from aftertaste.sinks.versions import Version, VersionedFolder
from aftertaste.sources.tables import Tables

# Caps the micro-batch size, and therefore the work retried on failure, regardless of table size.
_MAX_FILES_PER_CORE = 4


def replay(tables: Tables, name: str, folder: str, num_batches: int = 3) -> DataFrame:
    """Stream a table's rows, unchanged, in roughly ``num_batches`` or more micro-batches.

    A Parquet table with enough files is read in place. A file cannot span micro-batches, so any
    other table is first split into smaller files under ``folder``, which are reused on restart.
    """
    spark = tables.spark
    df = tables.read(name)
    path = tables.path(name)
    num_cores = spark.sparkContext.defaultParallelism
    num_files = len(df.inputFiles())
    if num_files < num_batches or not tables.has(f"{name}.parquet"):
        path = _split_into_files_once(
            df, join_path(folder, f"{name}_replay"), num_batches * num_cores
        )
        num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    files_per_batch = min(
        ceil(num_files / num_batches), _MAX_FILES_PER_CORE * num_cores
    )
    reader = spark.readStream.schema(df.schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _split_into_files_once(df: DataFrame, path: str, num_files: int) -> str:
    folder = VersionedFolder(df.sparkSession, path)
    if folder.latest().number == 0:
        part = folder.new_part()
        rows_per_file = ceil(df.count() / num_files)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            folder.path_of(part)
        )
        folder.publish(Version(1, [part]))
    return folder.path_of(folder.published().parts[0])
