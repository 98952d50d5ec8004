"""Session helpers: a configured SparkSession and the shared scratch folder."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slotscope.sources.versions import remove_folder

_intermediate: ContextVar[list[str] | None] = ContextVar("intermediate", default=None)


def build_session(app_name: str = "slotscope", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    Cluster settings (master, memory, ``spark.checkpoint.dir``) come from
    ``spark-submit``; ``master`` is only for local runs.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def runs_locally(spark: SparkSession) -> bool:
    """Whether driver and executors are one process on one machine."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    Stored intermediate tables and streaming checkpoints live below it so that
    every executor can reach them and they survive a lost executor.  When the
    session names none, a local run uses a folder below its warehouse
    directory; on a cluster that is an error, since executors would write to
    their own disks.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir()
    if folder:
        return folder
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not runs_locally(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    context.setCheckpointDir(configured)
    return context.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path below the shared folder for one run's output."""
    return os.path.join(shared_folder(spark), "slotscope", f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Remove at the end of the block every table that ``materialize`` wrote in it.

    Results are lazy and may still read those tables, so write them inside the
    block::

        with intermediate_tables(spark):
            near_duplicate_groups(docs).write.parquet(path)
    """
    written: list[str] = []
    outer = _intermediate.set(written)
    try:
        yield
    finally:
        _intermediate.reset(outer)
        for path in written:
            remove_folder(spark, path)


def materialize(df: DataFrame, purpose: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Cuts the lineage (a lost executor re-reads the table instead of replaying
    the parse) and gives later readers column pruning and filter pushdown;
    with ``partition_by``, readers filtering on those columns skip the other
    partitions entirely.  Inside ``intermediate_tables`` the table is removed
    at the end of the block, else it stays.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    if (written := _intermediate.get()) is not None:
        written.append(path)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def try_read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """Read a Parquet table, or return None when nothing exists at ``path``.

    Works for any file system Spark can reach (local, HDFS, object stores),
    since the existence check is Spark's own path resolution.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path``, on any file system Spark reaches
    (resolving a text source checks the path without reading it)."""
    try:
        spark.read.format("text").load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise
    return True
