"""Report files: ``key<TAB>number`` lines, and tables written by the jobs.

Keys are the report's key columns joined with ``_`` (plus a literal suffix for
the online and seminar counts).  Per-key reports are written in key order by
bytes -- Spark's string order is unsigned byte order, so ``orderBy`` on the
joined key gives exactly that -- and rankings are written as one file, highest
score first.  Integers print as ``663`` and doubles as ``5.0``.  Every writer
refuses to overwrite an existing output folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotscope.functions.text import joined_key


@dataclass(frozen=True)
class LineFormat:
    """How one report is rendered as text lines."""

    keys: tuple[str, ...]
    value: str
    suffix: str | None = None
    sep: str = "\t"
    ranking: bool = False


# Line layout of every report: key columns, value column, optional literal
# key suffix, separator, and whether it is a ranking (highest score first).
REPORT_FORMATS = {
    "course_utilization": LineFormat(("semester", "course"), "utilization"),
    "weekday_meetings": LineFormat(("semester", "weekday"), "n_meetings"),
    "top_time_slots": LineFormat(("semester", "time_slot"), "n_sections", ranking=True),
    "buildings_at_capacity": LineFormat(("semester", "building"), "utilization"),
    "top_building_utilization": LineFormat(("semester", "building"), "utilization", ranking=True),
    "courses_at_capacity": LineFormat(("semester", "course"), "utilization"),
    "top_course_enrollment": LineFormat(("semester", "course"), "enrollment", sep=";", ranking=True),
    "department_utilization": LineFormat(("semester", "dept"), "utilization"),
    "top_department_enrollment": LineFormat(("semester", "dept"), "enrollment", ranking=True),
    "building_sections": LineFormat(("semester", "building"), "n_sections"),
    "building_students_served": LineFormat(("semester", "building"), "enrollment"),
    "department_sections": LineFormat(("semester", "dept"), "n_sections"),
    "online_sections": LineFormat(("semester",), "n_sections", suffix="Online"),
    "seminar_sections": LineFormat(("semester",), "n_sections", suffix="Seminar"),
    "department_enrollment": LineFormat(("semester", "dept"), "enrollment"),
    "top_building_enrollment": LineFormat(("semester", "building"), "enrollment", ranking=True),
    "time_slot_sections": LineFormat(("semester", "time_slot"), "n_sections"),
    "building_exams": LineFormat(("semester", "building"), "n_exams"),
    "semester_exams": LineFormat(("semester",), "n_exams"),
    "department_exams": LineFormat(("semester", "dept"), "n_exams"),
}


def report_lines(report: DataFrame, fmt: LineFormat) -> DataFrame:
    """Render report rows as ``(key, line)``; ``key`` is kept for ordering."""
    parts = [F.col(k) for k in fmt.keys]
    if fmt.suffix:
        parts.append(F.lit(fmt.suffix))
    key = joined_key(*parts)
    line = F.concat(key, F.lit(fmt.sep), F.col(fmt.value).cast("string"))
    return report.select(key.alias("key"), line.alias("line"), F.col(fmt.value).alias("_score"))


def write_report(report: DataFrame, path: str, fmt: LineFormat, single_file: bool = False) -> None:
    """Write a report's lines in the order its format asks for.

    Per-key reports are range-partitioned by key, so the part files are in key
    order and no single task has to sort the whole report; ``single_file``
    merges them into one file (the order survives the merge).
    """
    lines = report_lines(report, fmt)
    if fmt.ranking:
        ordered = lines.repartition(1).sortWithinPartitions(F.col("_score").desc())
    else:
        ordered = lines.orderBy("key")
        if single_file:
            ordered = ordered.coalesce(1)
    ordered.select("line").write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a result as a Parquet table; fails if the folder exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_report_lines(spark, path: str, sep: str = "\t", value_type: str | None = None) -> DataFrame:
    """Read report lines back as ``(key, value)`` (quotes mean nothing; a
    line without separator has a null value).  With ``value_type``
    (``"bigint"``, ``"double"``) the value is typed, null when it does not
    parse, so saved rankings can be re-ranked numerically."""
    raw = spark.read.text(path)
    parts = F.split(F.col("value"), sep, 2)
    value = F.get(parts, 1)
    if value_type:
        value = value.try_cast(value_type)
    return raw.select(F.get(parts, 0).alias("key"), value.alias("value"))
