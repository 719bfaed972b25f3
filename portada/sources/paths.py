"""File systems: Spark's own through its Hadoop configuration, and Arrow's inside tasks."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    """``(FileSystem, Path)`` for ``path`` under the session's Hadoop configuration."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Make the folder ``path`` and those above it."""
    fs, hpath = hadoop_fs(spark, path)
    fs.mkdirs(hpath)


def local_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as tasks open it when it lies in the local file system, which may be a shared mount."""
    fs, hpath = hadoop_fs(spark, path)
    return fs.makeQualified(hpath).toUri().getPath() if fs.getScheme() == "file" else None


def store_of(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for ``path`` and the path within it, for files that tasks open."""
    if "://" in path:
        store, path = fs.FileSystem.from_uri(path)
    else:
        store, path = fs.LocalFileSystem(), path.removeprefix("file:")
    return store, path.rstrip("/")
