"""Row filters shared by the reports.

Each takes and returns a DataFrame and is a plain ``where`` so Catalyst can
push it toward the scan and fuse it with the parse.  The forms used here never
raise (no out-of-range index, no division), so predicate reordering is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotscope.functions.text import strip_control


def is_scheduled() -> Column:
    """Location, days and time slot known: none null, and lower-cased but
    untrimmed, location not ``''``/``'unknown'``, days not ``''``/``'unkwn'``,
    time slot not ``''``/``'unknown'``."""
    location = F.lower(F.col("location"))
    days = F.lower(F.col("days"))
    slot = F.lower(F.col("time_slot"))
    # Null tests on the raw columns, so a Parquet scan can apply them.
    return (
        F.col("location").isNotNull()
        & F.col("days").isNotNull()
        & F.col("time_slot").isNotNull()
        & ~location.isin("", "unknown")
        & ~days.isin("", "unkwn")
        & ~slot.isin("", "unknown")
    )


def scheduled(classes: DataFrame) -> DataFrame:
    """Keep sections with a known location, day code and time slot."""
    return classes.where(is_scheduled())


def enrolled_nonneg(df: DataFrame) -> DataFrame:
    """Keep rows whose enrollment parsed and is zero or more."""
    return df.where(F.col("enrolled") >= 0)


def enrolled_known(df: DataFrame) -> DataFrame:
    """Keep rows whose enrollment parsed, negative values included."""
    return df.where(F.col("enrolled").isNotNull())


def capacity_nonzero(df: DataFrame) -> DataFrame:
    """Keep rows with a parsed, nonzero capacity (negative capacity stays)."""
    return df.where(F.col("capacity") != 0)


def max_fields(df: DataFrame, limit: int = 11) -> DataFrame:
    """Keep rows from lines without surplus fields."""
    return df.where(F.col("n_fields") <= limit)


def is_valid_exam() -> Column:
    """An exam listing with a parsed enrollment of zero or more and at most
    14 fields."""
    return (F.col("enrolled") >= 0) & (F.col("n_fields") <= 14)


def valid_exams(exams: DataFrame) -> DataFrame:
    """Keep exam listings the exam reports can use."""
    return exams.where(is_valid_exam())


def is_online() -> Column:
    """Trimmed location is exactly ``Online`` (case-sensitive)."""
    return strip_control(F.col("location")) == F.lit("Online")


def online(classes: DataFrame) -> DataFrame:
    """Keep online sections."""
    return classes.where(is_online())


def title_contains(classes: DataFrame, text: str = "Seminar") -> DataFrame:
    """Keep sections whose course title contains ``text`` (case-sensitive)."""
    return classes.where(F.col("course").contains(text))


def at_least(report: DataFrame, column: str, threshold: float = 1) -> DataFrame:
    """Keep report rows whose value reaches a threshold; applied after the
    aggregate, like ``HAVING``."""
    return report.where(F.col(column) >= threshold)
