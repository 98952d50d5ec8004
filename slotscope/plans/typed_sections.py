"""Plans over the already typed class and exam tables.

``sections`` has the columns of ``class_sections`` (``row_id``, ``n_fields``,
``semester``, ``dept``, ``location``, ``days``, ``time_slot``, ``course``,
``enrolled``, ``capacity``); ``sittings`` those of ``exam_sittings``.  Values
are used as stored: nothing is trimmed unless a plan says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slotscope.functions.measures import truncated_utilization
from slotscope.functions.terms import term_number, term_season, term_year
from slotscope.functions.text import building_of, joined_key
from slotscope.operators import filters as flt
from slotscope.operators.derive import explode_weekdays, with_building, with_utilization
from slotscope.operators.ranking import rank_within, top_distinct
from slotscope.session import materialize

SECTION_COLUMNS = [
    "row_id",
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


def scheduled_sections(sections: DataFrame) -> DataFrame:
    """Sections with a known location, day code and time slot, unchanged."""
    return flt.scheduled(sections).select(*SECTION_COLUMNS)


def section_weekdays(sections: DataFrame) -> DataFrame:
    """One row per weekly meeting of every section with a day code, numbered
    from 1 in meeting order."""
    rows = sections.where(F.col("days").isNotNull()).select("row_id", "semester", "days")
    return explode_weekdays(rows, with_number=True).select(
        "row_id", "semester", "meeting_no", "weekday"
    )


def section_utilization(sections: DataFrame) -> DataFrame:
    """Every section with its building and truncated utilization (null when a
    number is missing or the capacity is zero)."""
    return sections.select(
        "row_id",
        "semester",
        "dept",
        building_of(F.col("location")).alias("building"),
        truncated_utilization(F.col("enrolled"), F.col("capacity")).alias("utilization"),
    )


def _valid_utilization(sections: DataFrame) -> DataFrame:
    rows = flt.capacity_nonzero(flt.enrolled_nonneg(flt.scheduled(sections)))
    return with_building(with_utilization(rows))


def top_course_utilization(sections: DataFrame, k: int = 10) -> DataFrame:
    """The k highest summed course utilizations, one course per distinct sum,
    ties to the greatest ``semester_course`` key."""
    sums = (
        _valid_utilization(sections)
        .groupBy("semester", "course")
        .agg(F.sum("utilization").alias("utilization"))
    )
    keys = ["semester", "course"]
    return top_distinct(sums, "utilization", keys, joined_key(*keys), k)


def department_enrollment_rollup(sections: DataFrame) -> DataFrame:
    """Sections and enrollment per department, per semester and overall, in
    one ``ROLLUP``: one scan, one Expand, one partial+final aggregate.

    ``level`` comes from ``grouping_id`` so a null semester or department
    value is never mistaken for a subtotal.
    """
    rows = flt.enrolled_nonneg(flt.scheduled(sections))
    rolled = rows.rollup("semester", "dept").agg(
        F.count(F.lit(1)).alias("n_sections"),
        F.sum(F.col("enrolled").cast("bigint")).alias("enrollment"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "department")
        .when(F.col("_gid") == 1, "semester")
        .otherwise("total")
    )
    return rolled.select(
        level.alias("level"), "semester", "dept", "n_sections", "enrollment"
    )


def distinct_courses_per_department(sections: DataFrame) -> DataFrame:
    """Sections and exact distinct course titles per semester and department.

    Spark rewrites the distinct count into two aggregates (first by
    department and course, then by department), so a large department is
    spread over many tasks instead of one set in one task.
    """
    rows = flt.enrolled_nonneg(flt.scheduled(sections))
    return rows.groupBy("semester", "dept").agg(
        F.count(F.lit(1)).alias("n_sections"),
        F.count_distinct(F.col("course")).alias("n_courses"),
    )


def approx_distinct_courses_per_department(sections: DataFrame, log2_entries: int = 12) -> DataFrame:
    """Distinct course titles per semester and department, estimated with a
    theta sketch per group.  A sketch keeps up to ``2 ** log2_entries`` hashes:
    it is exact for groups of fewer titles and grows no further for larger ones.
    Sketches pass over empty values, so every title is led by a fixed character."""
    rows = flt.enrolled_nonneg(flt.scheduled(sections))
    counted = rows.groupBy("semester", "dept").agg(
        F.count(F.lit(1)).alias("n_sections"),
        F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), F.col("course")), log2_entries)).alias("_est"),
    )
    return counted.select(
        "semester",
        "dept",
        "n_sections",
        F.least(F.col("_est"), F.col("n_sections")).cast("bigint").alias("n_courses_est"),
    )


def top_departments_per_semester(sections: DataFrame, k: int = 3) -> DataFrame:
    """Within each semester the departments ranked k or better by enrollment,
    equal totals sharing a rank.  The window runs over the per-department
    totals, not the sections."""
    rows = flt.enrolled_nonneg(flt.scheduled(sections))
    totals = rows.groupBy("semester", "dept").agg(
        F.sum(F.col("enrolled").cast("bigint")).alias("enrollment")
    )
    ranked = rank_within(totals, ["semester"], "enrollment")
    return ranked.where(F.col("rank") <= k).select("semester", "dept", "enrollment", "rank")


def term_enrollment_trend(sections: DataFrame) -> DataFrame:
    """Sections and enrollment per academic term in calendar order, with the
    change from the previous term that has a row.

    Only the per-term totals (a few rows per year) pass through the ordered
    window, never the sections themselves.
    """
    rows = flt.enrolled_nonneg(flt.scheduled(sections))
    totals = (
        rows.groupBy(term_number(F.col("semester")).alias("_term"))
        .agg(F.count(F.lit(1)).alias("n_sections"), F.sum(F.col("enrolled").cast("bigint")).alias("enrollment"))
        .where(F.col("_term").isNotNull())
    )
    return totals.select(
        term_year(F.col("_term")).alias("year"),
        term_season(F.col("_term")).alias("season"),
        "n_sections",
        "enrollment",
        (F.col("enrollment") - F.lag("enrollment").over(Window.orderBy("_term"))).alias("change"),
    )


def copied_term_schedules(sections: DataFrame) -> DataFrame:
    """For each term, the earlier term that most of its sections were copied
    from (the latest one on a tie), and how many were.

    Sections are alike when all columns but the id and the semester agree.
    They are counted per content and term first, which leaves each content with
    at most one entry per term; terms are compared inside those entries, and
    only counts per pair of terms are shuffled after that.
    """
    content = [c for c in SECTION_COLUMNS if c not in ("row_id", "semester")]
    rows = sections.select(term_number(F.col("semester")).alias("term"), *content).where(F.col("term").isNotNull())
    entries = (
        rows.groupBy("term", *content)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*content)
        .agg(F.collect_list(F.struct("term", "n")).alias("entries"))
    )
    # A term compared with itself gives the number of its sections.
    pairs = (
        entries.select("entries", F.inline("entries"))
        .select("term", "n", F.explode(F.filter("entries", lambda e: e["term"] <= F.col("term"))["term"]).alias("source"))
        .groupBy("term", "source")
        .agg(F.sum("n").alias("n"))
    )
    earlier = F.when(F.col("source") < F.col("term"), F.struct("n", "source"))
    terms = pairs.groupBy("term").agg(
        F.max(F.when(F.col("source") == F.col("term"), F.col("n"))).alias("n_sections"), F.max(earlier).alias("best")
    )
    n_copied = F.coalesce(F.col("best.n"), F.lit(0))
    return terms.select(
        term_year(F.col("term")).alias("year"),
        term_season(F.col("term")).alias("season"),
        "n_sections",
        term_year(F.col("best.source")).alias("source_year"),
        term_season(F.col("best.source")).alias("source_season"),
        n_copied.alias("n_copied"),
        (n_copied / F.col("n_sections")).alias("copied_share"),
    )


def overfull_sections(sections: DataFrame) -> DataFrame:
    """Scheduled sections at or beyond a positive capacity, with the excess."""
    rows = flt.scheduled(sections).where(
        (F.col("capacity") > 0) & (F.col("enrolled") >= F.col("capacity"))
    )
    return rows.select(
        "row_id",
        "semester",
        "dept",
        building_of(F.col("location")).alias("building"),
        "course",
        "enrolled",
        "capacity",
        truncated_utilization(F.col("enrolled"), F.col("capacity")).alias("utilization"),
        (F.col("enrolled").cast("bigint") - F.col("capacity")).cast("int").alias("excess"),
    )


def building_weekday_meetings(sections: DataFrame) -> DataFrame:
    """Weekly meetings per semester, building and weekday."""
    rows = flt.max_fields(flt.scheduled(sections)).select("semester", "location", "days")
    meetings = explode_weekdays(with_building(rows))
    return meetings.groupBy("semester", "building", "weekday").agg(
        F.count(F.lit(1)).alias("n_meetings")
    )


def utilization_quantiles_by_building(sections: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of utilization per semester and
    building.  ``percentile_approx`` keeps a bounded sketch per group (rank
    error at most n / accuracy), so a huge building never gathers its values
    in one task."""
    rows = _valid_utilization(sections)
    stats = rows.groupBy("semester", "building").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("utilization", [0.5, 0.9], accuracy).alias("_q"),
    )
    return stats.select(
        "semester",
        "building",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
    )


def frequent_course_titles(sections: DataFrame, support: float = 0.001) -> DataFrame:
    """Course titles holding at least ``support`` of all scheduled sections.

    Counts are exact: one distributed ``groupBy(course)`` (partial
    aggregation absorbs hot titles), with the null title kept as a group so
    the counts also sum to the total.  That per-title table is stored once in
    the shared folder; the total and the kept titles are both read off it, so
    the sections are scanned once.  Exact counts satisfy any approximate bound.
    """
    counts = materialize(
        flt.scheduled(sections).groupBy("course").agg(F.count(F.lit(1)).alias("n_sections_est")),
        "title-counts",
    )
    total = counts.select(F.sum("n_sections_est")).scalar()
    kept = counts.where(
        F.col("course").isNotNull() & (F.col("n_sections_est") >= F.lit(support) * total)
    )
    return kept.select("course", "n_sections_est", (F.col("n_sections_est") / total).alias("share"))


def exam_seat_demand(sittings: DataFrame) -> DataFrame:
    """Per semester and building, valid exams, the seats they need and the
    largest single exam."""
    rows = with_building(flt.valid_exams(sittings))
    return rows.groupBy("semester", "building").agg(
        F.count(F.lit(1)).alias("n_exams"),
        F.sum(F.col("enrolled").cast("bigint")).alias("seats"),
        F.max("enrolled").alias("largest_exam"),
    )
