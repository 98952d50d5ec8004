"""Catch-up runs of the streaming jobs over a data folder.

Each function streams one table of a data folder through its running report
with an ``availableNow`` trigger -- every line present is processed, in
micro-batches, and the query stops -- then returns the published result.
Output and checkpoint go to a fresh folder below ``spark.checkpoint.dir``; a
long-running deployment calls the ``start_*`` functions of
``slotscope.streaming.running`` with its own stable folders instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotscope.session import scratch_path, try_read_parquet
from slotscope.sources.tables import read_table
from slotscope.sources.versions import read_latest
from slotscope.streaming import running as rn


def _paths(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = scratch_path(spark, purpose)
    return os.path.join(base, "output"), os.path.join(base, "checkpoint")


def _lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table's lines as a stream: a table stored as a folder of Parquet
    files is streamed from that folder; a single ``<table>.parquet`` file is
    picked out of the data folder by name (a stream source needs a folder)."""
    stored = os.path.join(folder, f"{table}.parquet")
    if try_read_parquet(spark, os.path.join(stored, "*.parquet")) is not None:
        return rn.line_stream(spark, stored)
    return rn.line_stream(spark, folder, file_glob=f"{table}.parquet")


def _snapshot(spark: SparkSession, purpose: str, aggregate: DataFrame, finish=None) -> DataFrame:
    output, checkpoint = _paths(spark, purpose)
    rn.start_snapshots(aggregate, output, checkpoint, finish=finish, available_now=True).awaitTermination()
    return read_latest(spark, output)


def stream_ingest_class_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Typed class rows appended as line files arrive (caught up over the folder)."""
    output, checkpoint = _paths(spark, "stream-ingest")
    lines = _lines(spark, folder, "section_lines")
    query = rn.start_class_ingest(lines, output, checkpoint, available_now=True)
    query.awaitTermination()
    return spark.read.parquet(output)


def stream_department_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """Department enrollment kept current as class lines arrive."""
    lines = _lines(spark, folder, "section_lines")
    return _snapshot(spark, "stream-dept-enrollment", rn.running_department_enrollment(lines))


def stream_building_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Building section counts kept current as class lines arrive."""
    lines = _lines(spark, folder, "section_lines")
    return _snapshot(spark, "stream-building-sections", rn.running_building_sections(lines))


def stream_weekday_meetings(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday meeting counts kept current as class lines arrive."""
    lines = _lines(spark, folder, "section_lines")
    return _snapshot(spark, "stream-weekday-meetings", rn.running_weekday_meetings(lines))


def stream_semester_exams(spark: SparkSession, folder: str) -> DataFrame:
    """Semester exam counts kept current as exam lines arrive."""
    lines = _lines(spark, folder, "exam_lines")
    return _snapshot(spark, "stream-semester-exams", rn.running_semester_exams(lines))


def stream_top_department_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """The top ten department enrollments kept current as class lines arrive."""
    lines = _lines(spark, folder, "section_lines")
    totals = rn.running_department_enrollment(lines)
    ranking = _snapshot(spark, "stream-top-departments", totals, finish=rn.rank_departments)
    return ranking.orderBy(F.col("enrollment").desc())


def daily_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, files and deliveries received per UTC day, for both schedules."""
    deliveries = rn.running_deliveries(
        _lines(spark, folder, "section_lines"), _lines(spark, folder, "exam_lines")
    )
    return _snapshot(spark, "stream-daily-arrivals", deliveries, finish=rn.publish_daily_arrivals)


def stream_missing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Departments that delivered no class schedule by the first day of a term, kept current as files arrive."""
    arrivals = rn.running_file_arrivals(_lines(spark, folder, "section_lines"))
    alerts = rn.alert_missing_files(read_table(spark, folder, "terms"))
    return _snapshot(spark, "stream-missing-files", arrivals, finish=alerts)
