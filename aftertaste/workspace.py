"""Materialize intermediate results so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from aftertaste.folders import HadoopDirectory, join_path

Store = Callable[[DataFrame], DataFrame]

# Limits plan depth in iterative jobs, and the work recomputed after an executor is lost.
_CHECKPOINT_INTERVAL = 3


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under the cluster's shared checkpoint directory that lasts for this run."""
    path = _new_scratch_path(spark)
    HadoopDirectory(spark, path).create_for_this_run()
    return path


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch folder for a trial run if it is ``None``."""
    return create_scratch_folder(spark) if output_dir is None else str(output_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage like a checkpoint. Unlike a checkpoint, the result is columnar and
    has a known size, so later steps prune columns and can tell whether it can be broadcast.
    """
    return _materialize(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose tables are deleted on exit."""
    path = _new_scratch_path(spark)
    folder = HadoopDirectory(spark, path)
    folder.create_for_this_run()
    try:
        yield lambda rows: _materialize(rows, path)
    finally:
        folder.release()


def iterate(
    rows: DataFrame, step: Callable[[DataFrame], DataFrame], num_iterations: int
) -> DataFrame:
    """Apply ``step`` repeatedly, materializing periodically. ``step`` must read its input once."""
    with temporary_tables(rows.sparkSession) as materialize_temp:
        for iteration in range(1, num_iterations + 1):
            rows = step(rows)
            if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < num_iterations:
                rows = materialize_temp(rows)
        return materialize(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across several actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _materialize(rows: DataFrame, folder: str) -> DataFrame:
    path = join_path(folder, uuid4().hex)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _new_scratch_path(spark: SparkSession) -> str:
    return join_path(_get_checkpoint_root(spark), f"aftertaste-{uuid4().hex}")


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise ValueError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )
