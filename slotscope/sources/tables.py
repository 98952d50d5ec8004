"""Readers for the stored timetable tables and for raw text deliveries."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slotscope.session import materialize, path_exists, try_read_parquet
from slotscope.sources.schemas import DELIVERED_LINES, TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of a named table inside a data folder (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def _as_written(part: str) -> Column:
    """A file's path or name without the escapes of web addresses that Spark gives it."""
    return F.url_decode(F.replace(F.col(f"_metadata.{part}"), F.lit("+"), F.lit("%2B")))


def read_text_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read raw delivered text files, skipping no header.

    Files are found in ``path`` and all its subfolders (deliveries are filed by
    term).  The result has the columns of a delivered-lines table: ``line_no``
    is the line's place in its file from 1, and ``line_id`` rises with the
    file's name, then the line; ``source_file`` and ``received_at`` come from
    the file system, and so does ``file``, the file's name without folders.

    Spark reads large files in pieces, in any order.  The lines are therefore
    stored once, with their piece and their place in it; the counts of the
    pieces (one row each) then give every line its number.  Readers that need no
    order leave that out with ``numbered=False``: nothing is stored, ``line_id``
    is merely unique within one run and ``line_no`` null.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    if not numbered:
        return raw.select(
            F.monotonically_increasing_id().alias("line_id"),
            _as_written("file_path").alias("source_file"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            "value",
            _as_written("file_name").alias("file"),
        )
    stored = materialize(
        raw.select(
            _as_written("file_name").alias("file"),
            _as_written("file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("piece"),
            F.monotonically_increasing_id().alias("at"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            "value",
        ),
        "text-lines",
    )
    pieces = stored.groupBy("file", "source_file", "piece").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    everything = Window.orderBy("file", "source_file", "piece").rowsBetween(Window.unboundedPreceding, -1)
    within_file = Window.partitionBy("source_file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select(
        "source_file",
        "piece",
        "first",
        F.coalesce(F.sum("n").over(everything), F.lit(0)).alias("lines_before"),
        F.coalesce(F.sum("n").over(within_file), F.lit(0)).alias("file_lines_before"),
    )
    place = F.col("at") - F.col("first") + 1
    return stored.join(starts, ["source_file", "piece"]).select(
        (F.col("lines_before") + place).alias("line_id"),
        "source_file",
        (F.col("file_lines_before") + place).alias("line_no"),
        "received_at",
        "value",
        "file",
    )


def read_lines(spark: SparkSession, path: str, table: str, numbered: bool = True) -> DataFrame:
    """Read delivered lines from a folder in any of the accepted layouts.

    ``path`` may be a data folder holding ``<table>.parquet``, a Parquet table
    of delivered lines itself (a ``.parquet`` path or a folder of Parquet
    files), or a folder of raw comma-separated text files.  A folder that holds
    other tables but not this one is an error.  ``numbered`` matters for text
    files only: reports that keep no first or last line do without it.
    """
    stored = try_read_parquet(spark, table_path(path, table), DELIVERED_LINES)
    if stored is not None:
        return stored
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(DELIVERED_LINES).parquet(path)
    if any(path_exists(spark, table_path(path, other)) for other in TABLE_SCHEMAS):
        raise FileNotFoundError(f"{path} holds no table {table}")
    parts = try_read_parquet(spark, os.path.join(path, "*.parquet"))
    if parts is None:
        return read_text_lines(spark, path, numbered).select(*DELIVERED_LINES.names)
    if not set(DELIVERED_LINES.names) <= set(parts.columns):
        raise FileNotFoundError(f"the Parquet files in {path} are no delivered lines")
    return spark.read.schema(DELIVERED_LINES).parquet(os.path.join(path, "*.parquet"))
