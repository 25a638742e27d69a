"""Versioned dataset folders: each write is a new version committed atomically.

A dataset is a folder of ``version=<n>`` sub-folders. A version counts once
its ``_SUCCESS`` marker exists, which the Hadoop output committer writes only
after every task's output is in place, so readers never see a half-written
version and a failed write leaves the previous one readable. Old versions are
kept; retention is left to the storage's own lifecycle rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "version="


def _fs(spark: SparkSession, folder: str):
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path, jvm


def committed_versions(spark: SparkSession, folder: str) -> list[int]:
    """Version numbers under ``folder`` whose write completed, ascending."""
    fs, path, jvm = _fs(spark, folder)
    if not fs.exists(path):
        return []
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                versions.append(int(name[len(_PREFIX):]))
    return sorted(versions)


def _all_versions(spark: SparkSession, folder: str) -> list[int]:
    fs, path, _ = _fs(spark, folder)
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    return sorted(int(n[len(_PREFIX):]) for n in names if n.startswith(_PREFIX) and n[len(_PREFIX):].isdigit())


def version_path(folder: str, version: int) -> str:
    return f"{folder.rstrip('/')}/{_PREFIX}{version:010d}"


def next_version(spark: SparkSession, folder: str) -> int:
    existing = _all_versions(spark, folder)
    return (existing[-1] + 1) if existing else 1


def publish(df: DataFrame, folder: str) -> int:
    """Write ``df`` as the next version of the dataset in ``folder``; returns its number."""
    version = next_version(df.sparkSession, folder)
    df.write.mode("errorifexists").parquet(version_path(folder, version))
    return version


def read_current(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest committed version, or None when there is none."""
    versions = committed_versions(spark, folder)
    if not versions:
        return None
    return spark.read.parquet(version_path(folder, versions[-1]))
