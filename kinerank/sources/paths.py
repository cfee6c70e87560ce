"""Path and file utilities for any file system available through the session's Hadoop configuration."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class DirectoryEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark's readers and writers resolve ``path`` to."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the unescaped form of ``absolute_uri``, as Spark's readers expect it."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers match the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def safe_join(root: str, *parts: str) -> str:
    """Join parts under a root, rejecting empty, ``.`` and ``..`` segments to prevent path traversal."""
    relative_path = "/".join(parts)
    if {"", ".", ".."} & set(relative_path.split("/")):
        raise ValueError(f"{relative_path!r} is not a path inside the folder tree.")
    return f"{root}/{relative_path}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def entries(spark: SparkSession, folder: str) -> Iterator[DirectoryEntry]:
    """Yield a directory's direct children from a paginated listing, or nothing if it is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        statuses = file_system.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            status = statuses.next()
            yield DirectoryEntry(status.getPath().getName(), status.isDirectory())


def count_files(spark: SparkSession, folder: str) -> int:
    """Count files recursively using the file system's content summary, without fetching them."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return 0
    return file_system.getContentSummary(hadoop_path).getFileCount()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small directory, or an empty list if it is missing."""
    return sorted(entry.name for entry in entries(spark, folder))


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Return the integer partition values of the ``<column>=<value>`` subdirectories."""
    split_names = (name.partition("=") for name in list_names(spark, folder))
    return [int(value) for name, _, value in split_names if name == column]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and any missing parents."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Atomically create an empty file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    file_system, hadoop_path = resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
