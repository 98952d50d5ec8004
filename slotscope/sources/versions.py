"""Tables that are replaced whole: every version is written to a folder of its
own and counts once it is complete.

Nothing is overwritten.  A reader sees the last complete version, also while the
next one is being written, and a write that stops half-way leaves a folder that
is never read.  One writer at a time is expected.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a glob pattern, on any file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def version_of(path: str) -> int:
    return int(re.search(r"/version=(\d+)", path)[1])


def complete_versions(spark: SparkSession, folder: str) -> set[int]:
    """Versions whose write has finished."""
    return {version_of(path) for path in matching_paths(spark, f"{folder}/version=*/_SUCCESS")}


def write_version(rows: DataFrame, folder: str, partition_by: str | None = None) -> str:
    """Write ``rows`` as the next version below ``folder``; returns its path."""
    begun = [version_of(path) for path in matching_paths(rows.sparkSession, f"{folder}/version=*")]
    path = f"{folder}/version={max(begun, default=0) + 1:012d}"
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The last complete version."""
    complete = complete_versions(spark, folder)
    if not complete:
        raise FileNotFoundError(f"{folder} has no complete version")
    return spark.read.parquet(f"{folder}/version={max(complete):012d}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for folders that the caller wrote itself."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
