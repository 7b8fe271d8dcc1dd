"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class PathSummary:
    """A fingerprint of the files at a path, which changes whenever files are added or replaced."""

    path: str
    is_folder: bool
    files: int
    bytes: int
    listing_hash: str


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def summarize_path(spark: SparkSession, path: str) -> PathSummary:
    """Recursively count the files and bytes at a path, and hash the file paths, sizes and modification times."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    root_status = fs.getFileStatus(hadoop_path)
    stack, listing = [root_status], []
    while stack:
        if (status := stack.pop()).isDirectory():
            stack += fs.listStatus(status.getPath())
        else:
            listing.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
    listing_hash = hashlib.sha256(repr(sorted(listing)).encode()).hexdigest()
    return PathSummary(
        path,
        root_status.isDirectory(),
        len(listing),
        sum(size for _, size, _ in listing),
        listing_hash,
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)
