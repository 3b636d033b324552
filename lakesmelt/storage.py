"""File system operations that go through the Hadoop API in order to use the cluster's credentials.

This is the only module that accesses the JVM directly.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape the characters in ``path`` that Spark's readers would interpret as glob wildcards."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its scheme and no trailing slashes."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def count_files(spark: SparkSession, folder: str) -> int:
    """Count files under ``folder`` recursively, including hidden and zero-byte files. Return 0 if it doesn't exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    return (
        file_system.getContentSummary(hadoop_path).getFileCount()
        if file_system.exists(hadoop_path)
        else 0
    )


def count_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``, including subfolders."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted names of the files and folders directly in ``folder`` that start with ``prefix``."""
    file_system, pattern = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{escape_glob(prefix)}*"
    )
    return sorted(
        status.getPath().getName() for status in file_system.globStatus(pattern) or ()
    )


def has_visible_file(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a non-hidden file at any depth, stopping at the first match."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    pending = [hadoop_path]
    while pending:
        children = file_system.listStatusIterator(pending.pop())
        while children.hasNext():
            child = children.next()
            if not child.getPath().getName().startswith(("_", ".")):
                if child.isFile():
                    return True
                pending.append(child.getPath())
    return False


@contextmanager
def kept_if(
    spark: SparkSession, folder: str, is_worth_keeping: Callable[[], bool]
) -> Iterator[str]:
    """Yield a new ``folder`` path for the block to create. On normal exit, delete it unless ``is_worth_keeping()``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(folder)
    yield folder
    if not is_worth_keeping():
        file_system.delete(hadoop_path, True)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document to a new file. An existing file is never overwritten."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document, even from a hidden file that Spark's readers would skip."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


@dataclass(frozen=True)
class VersionedDocument:
    """A JSON document stored as numbered versions in a folder. Each version is written atomically."""

    spark: SparkSession
    folder: str

    def latest(self) -> Any:
        """Return the latest version of the document, or ``None`` if there is none."""
        latest_version = self._count()
        return (
            read_json(self.spark, self._path(latest_version))
            if latest_version
            else None
        )

    def add(self, document: Any) -> str:
        """Write the next version and return its path."""
        temp_path = f"{self.folder}/.{uuid.uuid4().hex}"
        path = self._path(self._count() + 1)
        write_json(self.spark, temp_path, document)
        file_system, hadoop_path = _get_filesystem_and_path(self.spark, temp_path)
        if not file_system.rename(
            hadoop_path, _get_filesystem_and_path(self.spark, path)[1]
        ):
            raise OSError(f"cannot write {path}")
        return path

    def _count(self) -> int:
        """Count the versions using binary search to avoid listing a long history."""
        upper_bound = 1
        while exists(self.spark, self._path(upper_bound)):
            upper_bound *= 2
        first_missing = bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2 + 1,
            key=lambda version: not exists(self.spark, self._path(version)),
        )
        return first_missing - 1

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:09d}.json"
