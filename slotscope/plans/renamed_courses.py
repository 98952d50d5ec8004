"""Courses that went on under a slightly different title.

A title counts as renamed when a department stops using it and starts using a
similar one soon afterwards.  Similar titles share most of their runs of three
letters.  To find them without comparing all titles of a department, each title
is looked up only by its rarest runs: two titles that are similar enough must
have one of those in common (prefix filtering), so no pair is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotscope.functions.terms import SEASONS, term_number, term_season, term_year
from slotscope.functions.text import strip_control
from slotscope.session import materialize


def plain_title(course: Column) -> Column:
    """Lower-case words with one space between; signs and repeated spaces don't count."""
    return F.btrim(F.regexp_replace(F.lower(course), r"[^\p{L}\p{N}]+", " "))


def course_spans(sections: DataFrame) -> DataFrame:
    """First and last term of every title of a department."""
    titles = sections.select(
        strip_control(F.col("dept")).alias("dept"), plain_title(F.col("course")).alias("title"), term_number(F.col("semester")).alias("term")
    ).where("dept <> '' AND title <> '' AND term IS NOT NULL")
    return titles.groupBy("dept", "title").agg(F.min("term").alias("first_term"), F.max("term").alias("last_term"))


def _letter_runs(title: Column) -> Column:
    padded = F.concat(F.lit(" "), title, F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.char_length(title)), lambda i: F.substr(padded, i, F.lit(3))))


def _with_runs(spans: DataFrame, percent: int) -> DataFrame:
    """Titles with their letter runs, the rarest first, and those to look them up by."""
    single = spans.select("*", F.explode(_letter_runs(F.col("title"))).alias("run"))
    counts = single.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    ordered = single.join(counts, "run").groupBy(*spans.columns).agg(F.array_sort(F.collect_list(F.struct("n", "run"))).alias("runs"))
    must_share = F.ceil(F.size("runs") * percent / 100).cast("int")
    numbers = F.filter(F.split("title", " "), lambda word: word.rlike("^([ivx]+|[0-9]+)$"))
    return ordered.select(
        *spans.columns,
        F.array_join(numbers, " ").alias("numbers"),
        F.col("runs.run").alias("runs"),
        F.slice("runs.run", F.lit(1), F.size("runs") - must_share + 1).alias("rarest"),
    )


def renamed_courses(sections: DataFrame, percent: int = 70, within_years: int = 1) -> DataFrame:
    """``dept, old_title, new_title, last_term, first_term, similarity``.

    The new title is first used after the old one's last term, at most
    ``within_years`` later.  ``similarity`` is the share of letter runs that
    both have, ``percent`` or more.  Titles whose numbers differ (``II`` and
    ``III``) are parts of a series and not renamed.  Rows without a department,
    a title or a readable term take no part.
    """
    titles = materialize(_with_runs(materialize(course_spans(sections), "course-spans"), percent), "title-runs")
    keyed = titles.withColumn("run", F.explode("rarest"))
    old, new = keyed.alias("old"), keyed.alias("new")
    gap = F.col("new.first_term") - F.col("old.last_term")
    pairs = old.join(new, [F.col(f"old.{c}") == F.col(f"new.{c}") for c in ("dept", "numbers", "run")]).where(
        gap.between(1, within_years * len(SEASONS))
        # A pair that meets under several runs counts under the first.
        & (F.get(F.array_intersect("old.rarest", "new.rarest"), F.lit(0)) == F.col("old.run"))
    )
    common = F.size(F.array_intersect("old.runs", "new.runs"))
    either = F.size("old.runs") + F.size("new.runs") - common
    label = lambda term: F.concat_ws(" ", term_season(term), term_year(term))
    return pairs.where(common * 100 >= either * percent).select(
        "old.dept",
        F.col("old.title").alias("old_title"),
        F.col("new.title").alias("new_title"),
        label(F.col("old.last_term")).alias("last_term"),
        label(F.col("new.first_term")).alias("first_term"),
        (common / either).alias("similarity"),
    )
