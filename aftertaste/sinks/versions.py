"""Atomic, versioned commits for files written by Spark.

A writer stages its files in a new subdirectory, then commits a numbered version referencing it::

    <path>/data-<id>/...
    <path>/_versions/0000000001.json

Readers use the highest version, so they never see a partial write, even if the writer crashes.
Files are never overwritten or deleted. Each path supports only one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from aftertaste.folders import HadoopDirectory, join_path


@dataclass(frozen=True)
class Version:
    """Metadata for one commit. Version 0 means nothing has been committed yet.

    ``source_version`` is the last source offset processed, such as a micro-batch ID or the
    version of an upstream table. It is committed atomically with the data, so a restarted job
    can tell exactly what it has already applied.
    """

    number: int = 0
    parts: list[str] = field(default_factory=list)
    source_version: int | None = None
    details: dict[str, Any] = field(default_factory=dict)


class VersionedFolder:
    """A directory whose contents are replaced by committing a new version."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._log = HadoopDirectory(spark, join_path(path, "_versions"))

    def latest(self) -> Version:
        # Version numbers are contiguous, so exponential search avoids listing the whole log.
        def is_missing(number: int) -> bool:
            return not self._log.contains(_file_name(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        number = bisect_left(range(1, upper_bound), True, key=is_missing)
        return self.numbered(number) if number else Version()

    def numbered(self, number: int) -> Version:
        """Load a current or historical version by number."""
        return Version(**json.loads(self._log.read_text(_file_name(number))))

    def published(self) -> Version:
        """Return the latest version. Raises ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version.number == 0:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return version

    def new_part(self) -> str:
        """Generate a unique name for a new data subdirectory."""
        return f"data-{uuid4().hex}"

    def path_of(self, part: str) -> str:
        return join_path(self.path, part)

    def publish(self, version: Version) -> None:
        """Commit ``version``. Raises ``FileExistsError`` if its number already exists."""
        self._log.publish_text(_file_name(version.number), json.dumps(asdict(version)))


def _file_name(number: int) -> str:
    return f"{number:010d}.json"
