"""Helpers for directory listings and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from feedweir.errors import StorageError


class StorageUsage(NamedTuple):
    """The total size and file count at a path."""

    total_bytes: int
    file_count: int


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, so later runs resolve it to the same location."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the escaped URI of ``path``, in the format used by ``DataFrame.inputFiles``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def usage(spark: SparkSession, path: str) -> StorageUsage:
    """Return the total size and file count of a file or directory tree."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return StorageUsage(summary.getLength(), summary.getFileCount())


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def contains_only_matching(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether ``folder`` is absent or all its non-hidden entries match the glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return True
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
        f"{{{pattern},_*,.*}}"
    )
    all_match = len(fs.listStatus(hadoop_path, glob_filter)) == len(
        fs.listStatus(hadoop_path)
    )
    return all_match and fs.isDirectory(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (fs, src_path), (_, dst_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    if fs.exists(dst_path) or not (
        fs.mkdirs(dst_path.getParent()) and fs.rename(src_path, dst_path)
    ):
        raise StorageError(
            f"could not move {source} to {target}; is another run writing here?"
        )


def read_marker(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON marker file written by :func:`write_marker`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Atomically write a small JSON file to ``path``, which must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise StorageError(f"{path} exists already; is another run writing here?")
    _, temp_path = _get_filesystem_and_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, default=str).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise StorageError(f"could not create {path}; is another run writing here?")
