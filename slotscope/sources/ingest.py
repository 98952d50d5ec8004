"""Parse delivered schedule lines into typed rows.

Lines are comma-separated with no quoting.  Trailing commas are removed before
splitting, so trailing empty fields never count.  Text fields are read by
position from the left; a class line's two numbers are read from its end, so a
comma inside a course title cuts the title but leaves the numbers right.

Parsing is a projection (``split``, ``get``, ``size``, guarded ``try_cast``):
it never fails a job on a bad line, needs no shuffle, and runs inside
whole-stage codegen right after the scan.

The split happens inside a one-element ``explode``.  Without it, Catalyst
pushes each report's filters below the parse and inlines the
``split(regexp_replace(...))`` into every predicate, so a line would be
split about ten times; behind the generator it is split once, the filters
read fields of the array, and columns the report does not use are still
pruned from the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotscope.functions.text import strict_int, strip_control
from slotscope.session import materialize
from slotscope.sources.tables import read_text_lines

# Columns a typed class row carries, in output order.
CLASS_COLUMNS = [
    "line_id",
    "source_file",
    "received_at",
    "n_fields",
    "semester",
    "dept",
    "location",
    "days",
    "time_slot",
    "course",
    "enrolled",
    "capacity",
]

EXAM_COLUMNS = [
    "line_id",
    "source_file",
    "received_at",
    "n_fields",
    "semester",
    "dept",
    "location",
    "enrolled",
]


def split_fields(value: Column) -> Column:
    """Pieces of a line after dropping all trailing commas (``''`` gives one piece)."""
    return F.split(F.regexp_replace(value, r",+\z", ""), ",", -1)


def _split_once(lines: DataFrame, carried: list[str]) -> DataFrame:
    """``carried`` columns plus ``_f``, the pieces of ``value``, computed once
    per line (see the module docstring)."""
    return lines.select(*carried, F.explode(F.array(split_fields(F.col("value")))).alias("_f"))


def class_fields(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed class rows: one per delivered line, header and short lines included.

    ``enrolled`` is the piece at ``max(n_fields - 2, 9)`` and ``capacity`` the
    piece at ``max(n_fields - 1, 10)``; each is an integer only when the whole
    piece is ``[+-]digits`` and fits in 32 bits.  A piece past the end is null.
    ``keep`` names extra columns of ``lines`` to carry along (e.g. ``line_no``).
    """
    f = F.col("_f")
    n = F.col("n_fields")
    carried = [c for c in ["line_id", "source_file", "received_at"] + (keep or [])]
    return (
        _split_once(lines, carried)
        .withColumn("n_fields", F.size(f))
        .select(
            *carried,
            "n_fields",
            F.get(f, 3).alias("semester"),
            F.get(f, 4).alias("dept"),
            F.get(f, 5).alias("location"),
            F.get(f, 6).alias("days"),
            F.get(f, 7).alias("time_slot"),
            F.get(f, 8).alias("course"),
            strict_int(F.get(f, F.greatest(n - 2, F.lit(9)))).alias("enrolled"),
            strict_int(F.get(f, F.greatest(n - 1, F.lit(10)))).alias("capacity"),
        )
    )


def parse_class_lines(lines: DataFrame) -> DataFrame:
    """Delivered class lines to typed class rows (columns ``CLASS_COLUMNS``)."""
    return class_fields(lines)


def import_schedule_folder(spark: SparkSession, path: str) -> DataFrame:
    """Import a folder of schedule text files as a stored table of typed rows.

    One row per text line, header and empty lines included, with the file's
    name and the line's place in it.  ``row_id`` rises with the file name, then
    the line, so a report that keeps a first or last section finds the right one.
    """
    typed = class_fields(read_text_lines(spark, path), keep=["line_no", "file"])
    return materialize(
        typed.select(
            F.col("line_id").alias("row_id"),
            "file",
            "line_no",
            *CLASS_COLUMNS[3:],
        ),
        "schedule-import",
    )


def parse_exam_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Delivered exam lines to typed exam rows (columns ``EXAM_COLUMNS``).

    Semester, department and the enrollment piece are trimmed of characters
    up to U+0020; the location is kept exactly as written.
    """
    f = F.col("_f")
    carried = ["line_id", "source_file", "received_at"] + (keep or [])
    return _split_once(lines, carried).select(
        *carried,
        F.size(f).alias("n_fields"),
        strip_control(F.get(f, 3)).alias("semester"),
        strip_control(F.get(f, 4)).alias("dept"),
        F.get(f, 5).alias("location"),
        strict_int(strip_control(F.get(f, 12))).alias("enrolled"),
    )


def typed_sections_as_classes(sections: DataFrame) -> DataFrame:
    """Present the typed class table with the column names of parsed lines.

    Reports key "first" and "last" rows on ``line_id``; a typed table's
    ``row_id`` plays that part.
    """
    return sections.withColumnRenamed("row_id", "line_id")
