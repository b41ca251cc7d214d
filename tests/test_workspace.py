"""Tests for scratch directories and materialized intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from aftertaste.folders import HadoopDirectory
from aftertaste.workspace import materialize, create_scratch_folder, temporary_tables


def mock_session(spark, master, checkpoint_dir):
    """Return a mock of the running session with the given master and checkpoint directory."""
    sc = spark.sparkContext
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, _jvm=sc._jvm, _jsc=sc._jsc
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_directories_are_created_under_checkpoint_dir(spark, tmp_path):
    cluster_session = mock_session(spark, "yarn", str(tmp_path))
    scratch_dirs = {
        create_scratch_folder(cluster_session),
        create_scratch_folder(cluster_session),
    }
    assert len(scratch_dirs) == 2 and scratch_dirs == {
        str(path) for path in tmp_path.iterdir()
    }


def test_cluster_session_requires_checkpoint_dir(spark):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_session(spark, "yarn", None))


def test_existing_directory_cannot_be_registered_for_cleanup(spark, tmp_path):
    with pytest.raises(FileExistsError):
        HadoopDirectory(spark, tmp_path).create_for_this_run()


def test_materialize_returns_file_backed_dataframe(spark):
    df = materialize(spark.range(5))
    assert df.inputFiles() and sorted(row.id for row in df.collect()) == [0, 1, 2, 3, 4]


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with temporary_tables(spark) as write_temp_table:
        [file_uri] = write_temp_table(spark.range(5, numPartitions=1)).inputFiles()
        assert Path(urlparse(file_uri).path).exists()
    assert not Path(urlparse(file_uri).path).exists()


def test_release_rejects_unowned_directory(spark, tmp_path):
    with pytest.raises(PermissionError):
        HadoopDirectory(spark, tmp_path).release()
    assert tmp_path.exists()
