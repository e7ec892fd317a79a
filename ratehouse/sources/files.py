"""Utilities for small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists and is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def matches(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``, which must not exist yet."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(f"{source} could not be moved to {target}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, which must not exist yet."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that this application created."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory that this application just created for deletion on exit."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


class CommitLog:
    """A directory of sequentially numbered JSON entries, where the highest number is current.

    Commits are atomic: each entry is written to a hidden temporary file and then renamed. An
    instance sees the log as of when it was opened, plus its own writes. If another writer has
    committed since, the next write fails instead of superseding that commit.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self.number = self._last_number()
        self.latest: dict | None = self.entry(self.number) if self.number else None

    def entry(self, number: int) -> dict:
        """Read the entry with the given 1-based commit number."""
        return json.loads(read_bytes(self._spark, self._path(number)))

    def last_where(self, predicate: Callable[[dict], bool]) -> dict | None:
        """Binary search for the last matching entry. All earlier entries must also match."""
        numbers = range(1, self.number + 1)
        number = bisect_left(numbers, True, key=lambda n: not predicate(self.entry(n)))
        return self.entry(number) if number else None

    def write(self, entry: dict) -> None:
        """Commit a new entry."""
        fs, target_path = _get_fs_and_path(self._spark, self._path(self.number + 1))
        _, temp_path = _get_fs_and_path(
            self._spark, f"{self._folder}/.draft-{uuid.uuid4().hex}"
        )
        write_bytes(self._spark, temp_path.toString(), json.dumps(entry).encode())
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self._folder} was changed by another writer")
        self.number += 1
        self.latest = entry

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:010d}.json"

    def _last_number(self) -> int:
        """Find the latest commit number by exponential search to avoid listing years of commits."""
        last, step = 0, 1
        while exists(self._spark, self._path(last + step)):
            last, step = last + step, step * 2
        while step := step // 2:
            if exists(self._spark, self._path(last + step)):
                last += step
        return last
