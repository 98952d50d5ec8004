"""Quarantine and profiling of delivered lines the reports cannot use.

Rejects keep the raw line next to the first rule it breaks, so a data team can
fix the source; together with the rows the reports keep, every delivered line
is accounted for exactly once.  All of it is row-local (no shuffle) except the
profile, which is one grouped aggregate of conditional counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotscope.operators.filters import is_scheduled
from slotscope.sources.ingest import class_fields, parse_exam_lines

REJECT_COLUMNS = ["line_id", "source_file", "line_no", "value", "reason"]


def _first_reason(rules: list[tuple[str, Column]]) -> Column:
    reason = None
    for name, broken in rules:
        reason = F.when(broken, F.lit(name)) if reason is None else reason.when(broken, F.lit(name))
    return reason


def _rejects(parsed: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    tagged = parsed.withColumn("reason", _first_reason(rules))
    return tagged.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def class_line_rejects(lines: DataFrame) -> DataFrame:
    """Class lines the enrollment reports cannot use, with the first broken
    rule: short, unscheduled, bad_enrolled, negative_enrolled, bad_capacity,
    zero_capacity.  Wide lines are not rejected for their width."""
    parsed = class_fields(lines, keep=["line_no", "value"])
    rules = [
        ("short", F.col("n_fields") < 11),
        ("unscheduled", ~is_scheduled()),
        ("bad_enrolled", F.col("enrolled").isNull()),
        ("negative_enrolled", F.col("enrolled") < 0),
        ("bad_capacity", F.col("capacity").isNull()),
        ("zero_capacity", F.col("capacity") == 0),
    ]
    return _rejects(parsed, rules)


def exam_line_rejects(lines: DataFrame) -> DataFrame:
    """Exam lines the exam reports cannot use, with the first broken rule:
    short, wide, bad_enrolled, negative_enrolled."""
    parsed = parse_exam_lines(lines, keep=["line_no", "value"])
    rules = [
        ("short", F.col("n_fields") < 13),
        ("wide", F.col("n_fields") > 14),
        ("bad_enrolled", F.col("enrolled").isNull()),
        ("negative_enrolled", F.col("enrolled") < 0),
    ]
    return _rejects(parsed, rules)


def schedule_quality_profile(classes: DataFrame) -> DataFrame:
    """Per semester label as parsed (null is one group), the number of lines
    and how many break each cleaning rule, counted independently."""
    enrolled, capacity, n = F.col("enrolled"), F.col("capacity"), F.col("n_fields")
    return classes.groupBy("semester").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~is_scheduled()).alias("n_unscheduled"),
        F.count_if(enrolled.isNull()).alias("n_bad_enrolled"),
        F.count_if(enrolled < 0).alias("n_negative_enrolled"),
        F.count_if(capacity == 0).alias("n_zero_capacity"),
        F.count_if(capacity < 0).alias("n_negative_capacity"),
        F.count_if(n > 11).alias("n_wide"),
        F.count_if(n < 11).alias("n_short"),
        F.count_if((capacity > 0) & (enrolled > capacity)).alias("n_over_capacity"),
    )
