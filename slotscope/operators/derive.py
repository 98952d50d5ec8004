"""Derived columns and row generators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotscope.functions.measures import truncated_utilization
from slotscope.functions.text import building_of
from slotscope.functions.weekdays import meeting_codes, weekday_name


def with_building(df: DataFrame) -> DataFrame:
    """Add ``building``: the location up to its first space."""
    return df.withColumn("building", building_of(F.col("location")))


def with_utilization(df: DataFrame) -> DataFrame:
    """Add ``utilization``: enrolled over capacity truncated toward zero."""
    return df.withColumn(
        "utilization", truncated_utilization(F.col("enrolled"), F.col("capacity"))
    )


def explode_weekdays(df: DataFrame, with_number: bool = False) -> DataFrame:
    """One row per weekly meeting, with its ``weekday`` name.

    Letters count each time they appear; a hyphenated code is an inclusive
    range.  With ``with_number`` a 1-based ``meeting_no`` is added as well.
    The generator is a built-in ``explode`` over a JVM expression, so rows never
    leave codegen for Python.
    """
    codes = meeting_codes(F.col("days"))
    if with_number:
        exploded = df.select("*", F.posexplode(codes).alias("_pos", "_code"))
        exploded = exploded.withColumn("meeting_no", (F.col("_pos") + 1).cast("int"))
        exploded = exploded.drop("_pos")
    else:
        exploded = df.select("*", F.explode(codes).alias("_code"))
    return exploded.withColumn("weekday", weekday_name(F.col("_code"))).drop("_code")
