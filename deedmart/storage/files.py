"""Utilities for marker files and small control files on any file system the session can access.

PySpark has no file system API, so this module uses Hadoop's.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, with its scheme and without a trailing slash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching the glob ``pattern``, relative to ``folder``."""
    depth = pattern.count("/") + 1
    paths = (status.getPath().toString() for status in _glob(spark, folder, pattern))
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def get_folder_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each folder matched by :func:`find_paths`."""
    fs, _ = _get_fs_and_path(spark, folder)
    paths = {
        path: _hadoop_path(spark, f"{folder}/{path}")
        for path in find_paths(spark, folder, pattern)
    }
    return {
        path: fs.getContentSummary(hadoop_path).getLength()
        for path, hadoop_path in paths.items()
    }


def create_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a new text file atomically, so readers never see a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = _hadoop_path(spark, f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class ManagedFolder:
    """A folder with a unique generated name. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._spark = spark
        self.name = f"{label}-{uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self, subfolder: str = "") -> None:
        """Recursively delete the folder, or only ``subfolder`` if given."""
        fs, hadoop_path = _get_fs_and_path(self._spark, f"{self.path}/{subfolder}")
        fs.delete(hadoop_path, True)


@dataclass(frozen=True)
class Journal:
    """A small versioned JSON document, stored as numbered files. The highest version is the current one.

    Each change creates a new file, so readers never see a partial write and the history is preserved.
    """

    spark: SparkSession
    folder: str

    def read(self) -> dict:
        """Return the latest state, or an empty dict if none has been written."""
        return self._state(self._last_number())

    def write(self, state: dict) -> None:
        """Write ``state`` as a new version."""
        self._add(self._last_number() + 1, state)

    def update(self, changes: dict) -> None:
        """Merge ``changes`` into the latest state, preserving all other entries regardless of their writer."""
        latest_version = self._last_number()
        self._add(latest_version + 1, self._state(latest_version) | changes)

    def _state(self, version: int) -> dict:
        return json.loads(read_text(self.spark, self._path(version))) if version else {}

    def _add(self, version: int, state: dict) -> None:
        create_text(self.spark, self._path(version), json.dumps(state, indent=2))

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:09d}.json"

    def _last_number(self) -> int:
        statuses = _glob(self.spark, self.folder, "*.json")
        return (
            int(statuses[-1].getPath().getName().removesuffix(".json"))
            if statuses
            else 0
        )


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _glob(spark: SparkSession, folder: str, pattern: str):
    """Return the Hadoop ``FileStatus`` of each match, sorted by path."""
    escaped_folder = re.sub(r"([*?\[\]{}])", r"\\\1", folder)
    fs, hadoop_path = _get_fs_and_path(spark, f"{escaped_folder}/{pattern}")
    return fs.globStatus(hadoop_path) or ()
