"""Folders on whatever file system their path names, through Hadoop's client."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    """The path as Hadoop's own type, and the file system that holds it."""
    there = spark._jvm.org.apache.hadoop.fs.Path(path)
    return there, there.getFileSystem(spark._jsc.hadoopConfiguration())


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether a job wrote the table at ``path`` to its end."""
    done, fs = _open(spark, f"{path}/_SUCCESS")
    return fs.exists(done)


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path`` yet."""
    there, fs = _open(spark, path)
    return is_finished(spark, path) or (fs.exists(there) and len(fs.listStatus(there)) > 0)


def existing(spark: SparkSession, path: str, names: list[str]) -> list[str]:
    """Those of the ``names`` that are files or folders right below ``path``; nothing else there is listed."""
    there, fs = _open(spark, path)
    make = spark._jvm.org.apache.hadoop.fs.Path
    return [name for name in names if fs.exists(make(there, name))]


def make_folder(spark: SparkSession, path: str) -> None:
    there, fs = _open(spark, path)
    fs.mkdirs(there)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself has written."""
    there, fs = _open(spark, path)
    fs.delete(there, True)
