"""Fixed schemas of the stored tables.

Reading with a declared schema (never inferring) keeps every job's plan stable
and lets Parquet prune columns and push filters from the first scan on.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Delivered lines of one schedule (classes or exams), one row per line.
DELIVERED_LINES = StructType(
    [
        StructField("line_id", LongType(), False),
        StructField("source_file", StringType(), False),
        StructField("line_no", IntegerType(), False),
        StructField("received_at", TimestampType(), False),
        StructField("value", StringType(), False),
    ]
)

# Class records already typed (same dirt as the lines, no parsing needed).
CLASS_SECTIONS = StructType(
    [
        StructField("row_id", LongType(), False),
        StructField("n_fields", IntegerType(), False),
        StructField("semester", StringType()),
        StructField("dept", StringType()),
        StructField("location", StringType()),
        StructField("days", StringType()),
        StructField("time_slot", StringType()),
        StructField("course", StringType()),
        StructField("enrolled", IntegerType()),
        StructField("capacity", IntegerType()),
    ]
)

# Sections with their enrollment on census day.
CENSUS_SECTIONS = StructType([field for field in CLASS_SECTIONS if field.name != "n_fields"])

# Exam records already typed.
EXAM_SITTINGS = StructType(
    [
        StructField("row_id", LongType(), False),
        StructField("n_fields", IntegerType(), False),
        StructField("semester", StringType()),
        StructField("dept", StringType()),
        StructField("location", StringType()),
        StructField("enrolled", IntegerType()),
    ]
)

# Lines of report files written by earlier runs.
SAVED_REPORTS = StructType(
    [
        StructField("line_id", LongType(), False),
        StructField("report", StringType(), False),
        StructField("source_file", StringType(), False),
        StructField("line_no", IntegerType(), False),
        StructField("value", StringType(), False),
    ]
)

# Calendar of terms and their sessions.
TERMS = StructType(
    [
        StructField("term_id", LongType(), False),
        StructField("term", StringType(), False),
        StructField("session", StringType()),
        StructField("first_day", DateType()),
    ]
)

TABLE_SCHEMAS = {
    "section_lines": DELIVERED_LINES,
    "exam_lines": DELIVERED_LINES,
    "class_sections": CLASS_SECTIONS,
    "census_sections": CENSUS_SECTIONS,
    "exam_sittings": EXAM_SITTINGS,
    "saved_reports": SAVED_REPORTS,
    "terms": TERMS,
}
