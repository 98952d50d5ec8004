"""Deliveries of schedule files: re-sent files, the current schedule, arrivals.

A delivery is the set of lines of one table sharing ``source_file`` and
``received_at``.  Every plan here first reduces lines to one row per delivery
(or per file) with a grouped aggregate, so the expensive steps move one row per
delivery rather than one per line; only the content comparison of re-sent
files touches their lines, and only those of their last two deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slotscope.operators.filters import is_scheduled
from slotscope.sources.ingest import class_fields


def redelivered_files(*tables: DataFrame) -> DataFrame:
    """Files delivered at least twice, with delivery count, first and last
    arrival, and whether the last delivery's multiset of ``(line_no, value)``
    differs from the one before it (byte-exact)."""
    tagged = [t.select(F.lit(i).alias("_table"), "source_file", "received_at", "line_no", "value")
              for i, t in enumerate(tables)]
    lines = tagged[0]
    for t in tagged[1:]:
        lines = lines.unionByName(t)
    per_delivery = lines.groupBy("_table", "source_file", "received_at").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    order = Window.partitionBy("source_file").orderBy(F.col("received_at").desc(), F.col("_table").desc())
    ranked = per_delivery.withColumn("_recency", F.row_number().over(order))
    files = ranked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    ).where(F.col("n_deliveries") >= 2)
    last_two = ranked.where(F.col("_recency") <= 2).join(
        files.select("source_file"), on="source_file", how="left_semi"
    )
    compared = (
        lines.join(
            last_two.select("_table", "source_file", "received_at", "_recency"),
            on=["_table", "source_file", "received_at"],
        )
        .groupBy("source_file", "line_no", "value")
        .agg(
            F.count(F.when(F.col("_recency") == 1, F.lit(1))).alias("_latest"),
            F.count(F.when(F.col("_recency") == 2, F.lit(1))).alias("_previous"),
        )
        .groupBy("source_file")
        .agg(F.max((F.col("_latest") != F.col("_previous")).cast("int")).alias("_diff"))
    )
    return files.join(compared, on="source_file", how="left").select(
        "source_file",
        "n_deliveries",
        "first_at",
        "last_at",
        F.coalesce(F.col("_diff") == 1, F.lit(False)).alias("changed"),
    )


MERGED_COLUMNS = [
    "line_id",
    "source_file",
    "line_no",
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


def latest_delivery_lines(lines: DataFrame) -> DataFrame:
    """Lines of each file's latest delivery (greatest ``received_at``).

    The latest arrival per file is a one-row-per-file aggregate; the lines are
    then kept with a semi join on ``(source_file, received_at)``.
    """
    latest = lines.groupBy("source_file").agg(F.max("received_at").alias("received_at"))
    return lines.join(latest, on=["source_file", "received_at"], how="left_semi")


def current_schedule(lines: DataFrame) -> DataFrame:
    """The current class schedule: every line of each file's latest delivery,
    parsed, with its ``line_no``.  Earlier deliveries of a file are gone;
    lines repeated inside one delivery stay repeated."""
    return class_fields(latest_delivery_lines(lines), keep=["line_no"]).select(*MERGED_COLUMNS)


def daily_arrivals(class_lines: DataFrame, exam_lines: DataFrame) -> DataFrame:
    """Lines, files and deliveries received per UTC calendar day and schedule."""
    return arrivals_by_day(deliveries_by_day(class_lines, exam_lines))


def utc_day(moment: str | Column = "received_at") -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def deliveries_by_day(class_lines: DataFrame, exam_lines: DataFrame) -> DataFrame:
    """One row per (schedule, day, source_file, received_at) with its lines."""
    both = class_lines.select(F.lit("class").alias("schedule"), "source_file", "received_at").unionByName(
        exam_lines.select(F.lit("exam").alias("schedule"), "source_file", "received_at")
    )
    return both.groupBy("schedule", utc_day().alias("day"), "source_file", "received_at").agg(
        F.count(F.lit(1)).alias("n_lines")
    )


def arrivals_by_day(deliveries: DataFrame) -> DataFrame:
    """Roll per-delivery line counts up to one row per schedule and day.  A
    delivery lies on one day, so counting its rows counts deliveries."""
    return deliveries.groupBy("schedule", "day").agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.count_distinct("source_file").alias("n_files"),
        F.count(F.lit(1)).alias("n_deliveries"),
    )


def late_deliveries(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Files that first arrived after the first day of their term, with the
    delay in days.

    The third part of a file's path names its term (``fall2019`` for a calendar
    label ``Fall 2019``; spaces and case do not matter).  A term with several
    sessions begins with the earliest announced one.  Files whose term is
    unknown or has no first day yet are left out.
    """
    files = lines.groupBy("source_file").agg(F.min("received_at").alias("first_at"))
    begins = terms.groupBy(F.lower(F.replace("term", F.lit(" "), F.lit(""))).alias("_term")).agg(
        F.min("first_day").alias("first_day")
    )
    named = files.withColumn("term", F.get(F.split("source_file", "/"), 2))
    days_late = F.date_diff(utc_day("first_at"), F.col("first_day"))
    return (
        named.join(begins, F.lower("term") == F.col("_term"))
        .select("term", "source_file", "first_day", "first_at", days_late.alias("days_late"))
        .where(F.col("days_late") > 0)
    )


def file_term(source_file: str = "source_file") -> Column:
    """The term that a file's path names (``fall2019``), in lower case; null if it names none."""
    return F.lower(F.get(F.split(source_file, "/"), 2))


def schedule_as_of(class_lines: DataFrame, exam_lines: DataFrame) -> DataFrame:
    """For every delivery of an exam file, the class schedule of its term as known then.

    In force is each class file's latest delivery up to that moment: the number
    of such files, their scheduled sections and enrollment, and the sections of
    the term once all deliveries have arrived.  A delivery without a term has
    zeros.

    Lines are reduced to one row per delivery.  A delivery then counts as the
    change it makes to its term, so that what is in force is a running total,
    and no delivery is paired with all that came before it.
    """
    sections = class_fields(class_lines).where(is_scheduled())
    counted = sections.groupBy("source_file", "received_at").agg(
        F.count(F.lit(1)).alias("n_sections"),
        F.sum(F.when(F.col("enrolled") >= 0, F.col("enrolled").cast("bigint"))).alias("enrollment"),
    )
    deliveries = class_lines.select("source_file", "received_at").distinct().join(counted, ["source_file", "received_at"], "left")
    file_order = Window.partitionBy("source_file").orderBy("received_at")
    change = lambda c: F.coalesce(F.col(c), F.lit(0)) - F.coalesce(F.lag(F.coalesce(F.col(c), F.lit(0))).over(file_order), F.lit(0))
    changes = deliveries.select(
        file_term().alias("term"),
        "received_at",
        F.lit(None).cast("string").alias("source_file"),
        F.when(F.row_number().over(file_order) == 1, 1).otherwise(0).cast("bigint").alias("n_files"),
        change("n_sections").alias("n_sections"),
        change("enrollment").alias("enrollment"),
    ).where(F.col("term").isNotNull())
    moments = exam_lines.select("source_file", "received_at").distinct().withColumn("term", file_term())
    # Ordering by time alone gives rows of the same moment the same total.
    so_far = Window.partitionBy("term").orderBy("received_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c, window: F.coalesce(F.sum(c).over(window), F.lit(0)).alias(c)
    return (
        changes.unionByName(moments, allowMissingColumns=True)
        .select(
            "source_file",
            "received_at",
            "term",
            *[total(c, so_far) for c in ("n_files", "n_sections", "enrollment")],
            F.coalesce(F.sum("n_sections").over(Window.partitionBy("term")), F.lit(0)).alias("final_sections"),
        )
        .where(F.col("source_file").isNotNull())
    )


def file_arrivals(class_lines: DataFrame) -> DataFrame:
    """Per term and department that file paths name, when the first line and the last one arrived.

    A path such as ``registrar/schedule/fall2019/gen-000.csv`` names both; the
    department ends at the last hyphen.  Other files have nulls.
    """
    dept = F.regexp_extract(F.lower(F.get(F.split("source_file", "/"), 3)), r"(?s)^(.*)-", 1)
    named = F.instr(F.get(F.split("source_file", "/"), 3), "-") > 0
    return class_lines.groupBy(F.when(named, file_term()).alias("term"), F.when(named, dept).alias("dept")).agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")
    )


def missing_files(arrivals: DataFrame, terms: DataFrame) -> DataFrame:
    """Departments without a class schedule when a term began, though they had one a year earlier.

    ``arrivals`` are those of ``file_arrivals``.  A file counts if it arrived by
    the end of the term's first day (UTC), that of its earliest announced
    session.  Terms that begin on the day of the newest arrival, or later, are not due.
    """
    label = F.lower(F.replace("term", F.lit(" "), F.lit("")))
    begins = (
        terms.groupBy(label.alias("term"))
        .agg(F.min("first_day").alias("first_day"))
        .where(F.col("term").rlike(r"^\p{L}+[0-9]{4}\z") & F.col("first_day").isNotNull())
    )
    year = F.substring("term", -4, 4).cast("int")
    season = F.expr("left(term, length(term) - 4)")
    newest = arrivals.agg(utc_day(F.max("last_at")).alias("newest"))
    due = (
        begins.join(F.broadcast(newest), F.col("first_day") < F.col("newest"))  # one row
        .select("term", F.concat(season, F.lpad((year - 1).cast("string"), 4, "0")).alias("year_earlier"), "first_day")
    )
    in_time = utc_day("first_at") <= F.col("first_day")
    earlier = arrivals.withColumnRenamed("term", "year_earlier").where(F.col("dept").isNotNull())
    expected = due.join(earlier, "year_earlier").where(in_time).select("term", "dept", "first_day")
    delivered = arrivals.join(due, "term").where(in_time).select("term", "dept")
    return expected.join(delivered, ["term", "dept"], "left_anti")
