"""I/O for small files, such as the run manifest, on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has already written the same file."""


class HadoopDirectory:
    """Access to the files in a directory through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._new_path(folder).getFileSystem(hadoop_conf)

    def _path(self, name: str) -> Any:
        return self._new_path(f"{self.folder}/{name}")

    def matching(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern, in sorted order."""
        return [
            str(status.getPath())
            for status in self._system.globStatus(self._path(pattern)) or []
        ]

    def last_matching(self, pattern: str) -> str | None:
        """Return the last matching file name, or None, without fetching the others from the JVM."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def exists(self, name: str) -> bool:
        """Return whether the named file exists."""
        return self._system.exists(self._path(name))

    def read(self, name: str) -> str:
        """Return the contents of a file as text."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file by writing to a temp path and renaming, so readers never see partial data."""
        temp_path = self._path(f"draft-{uuid.uuid4().hex}")
        target_path = self._path(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, target_path):
            raise ConcurrentWriteError(
                f"{target_path} was written by another job; run this one again."
            )


class VersionedJsonLog:
    """A JSON document stored as one file per version, where the highest version is current."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._files = HadoopDirectory(spark, folder)
        self._last_seen = 0

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its document, or `(0, {})` if the log is empty."""
        # The history may be long, so list it only once and then probe for the next version.
        version = self._last_seen
        if not version and (name := self._files.last_matching("[0-9]*.json")):
            version = int(name.removesuffix(".json"))
        while self._files.exists(self._name(version + 1)):
            version += 1
        self._last_seen = version
        return version, (
            json.loads(self._files.read(self._name(version))) if version else {}
        )

    def read(self) -> dict[str, Any]:
        """Return the latest document."""
        return self.latest()[1]

    def write(self, version: int, document: dict[str, Any]) -> None:
        """Write `document` as `version`, raising `ConcurrentWriteError` if that version exists."""
        self._files.create(
            self._name(version), json.dumps(document, indent=2, ensure_ascii=False)
        )

    def update(self, **fields: Any) -> None:
        """Write a new version with `fields` merged in, creating the document if needed."""
        version, document = self.latest()
        self.write(version + 1, {**document, **fields})
