"""Small-file I/O on any file system supported by Spark (local, HDFS, object stores)."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Append path components to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


class HadoopDirectory:
    """A directory on a Hadoop file system. For metadata only; use Spark for data I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(str(path))
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._created = False

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, so every node resolves it the same way."""
        return self._files.makeQualified(self._path).toUri().toString()

    def create_for_this_run(self) -> None:
        """Create the directory, which must not exist, and mark it for deletion on exit."""
        if self._files.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
        self._created = True

    def release(self) -> None:
        """Delete the directory immediately. Only the instance that created it may do so."""
        if not self._created:
            raise PermissionError(
                f"{self._path.toString()} was not created by this run"
            )
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def names(self) -> list[str]:
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def rename(self, name: str, new_name: str) -> None:
        """Atomically rename an entry. Never overwrites an existing entry."""
        source = self._to_path(self._path, name)
        target = self._to_path(self._path, new_name)
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(target.toString())

    def contains(self, name: str) -> bool:
        return self._files.exists(self._to_path(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Never overwrites an existing file."""
        temp_name = f".{uuid4().hex}"
        stream = self._files.create(self._to_path(self._path, temp_name), False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        self.rename(temp_name, name)
