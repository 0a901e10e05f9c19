"""Directory listings and small JSON records on any Hadoop-compatible file system."""

from __future__ import annotations

import bisect
import json
import uuid

from pyspark.sql import SparkSession

RECORD_FILE = "record.json"


class HadoopFileStore:
    """Wrapper around the Hadoop file system for ``root``. All method paths are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str = "") -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted, non-hidden entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def modified_at(self, path: str) -> int:
        """Return a path's modification time in milliseconds, according to the file system's clock."""
        return self._system.getFileStatus(self._path(path)).getModificationTime()

    def last_number(self, directory: str) -> int:
        """Return the highest record number, or 0, using exponential search. Numbers must be contiguous from 1."""

        def is_missing(number: int) -> bool:
            return not self.exists(f"{directory}/{number}")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, creating the target's parents as needed."""
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Cannot move {source} to {target} in {self.root}")

    def read_record(self, name: str) -> dict:
        """Read a record written by :meth:`create_record`."""
        stream = self._system.open(self._path(f"{name}/{RECORD_FILE}"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_record(self, name: str, content: dict) -> bool:
        """Atomically create a JSON record if it does not exist. Return whether this call created it.

        The record is committed by renaming a directory. A rename never replaces a non-empty directory,
        so exactly one of several concurrent writers reads back its own token.
        """
        token = uuid.uuid4().hex
        pending_dir = f"_pending/{token}"
        stream = self._system.create(self._path(f"{pending_dir}/{RECORD_FILE}"), False)
        try:
            stream.write(json.dumps({**content, "token": token}).encode())
        finally:
            stream.close()
        if not self.exists(name):
            self.move(pending_dir, name)
        return self.read_record(name)["token"] == token

    def _path(self, path: str):
        return self._path_class(f"{self.root}/{path}")
