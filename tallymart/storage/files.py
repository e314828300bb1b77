"""Helpers for marker files and directory listings on any Hadoop-compatible file system."""

import fnmatch
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Hadoop file system errors surface in Python as Py4JJavaError.
StoreError = Py4JJavaError


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint built from the path, its modification time, file count and size."""
    fs, hadoop_path = resolve_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    file_stats = f"{summary.getFileCount()}:{summary.getLength()}"
    return f"{status.getPath()}:{status.getModificationTime()}:{file_stats}"


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder to `target`, which must not already exist."""
    (fs, source_path), (_, target_path) = resolve_path(spark, path), resolve_path(
        spark, target
    )
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(f"{target} was created by another writer")


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the entry names in `folder` matching a glob pattern, or [] if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return fnmatch.filter((entry.getPath().getName() for entry in entries), pattern)


def numbers_in(spark: SparkSession, folder: str, suffix: str) -> list[int]:
    """Return the numbers from files named `<number><suffix>` in `folder`, in ascending order."""
    return sorted(
        int(name.removesuffix(suffix))
        for name in list_names(spark, folder, f"*{suffix}")
    )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file in place. Not atomic: concurrent readers may see a partial write."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    move(spark, temp_path, path)
