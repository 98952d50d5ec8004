"""All reports in one run, as one long result tagged by report.

Running the seventeen class reports one after another would scan and parse
the class lines seventeen times.  Instead every scheduled row is fanned out to
each grain it belongs to -- its building, department, course, time slot,
semester, and one row per weekly meeting for the weekday grain -- and a single
aggregate computes every count, sum and first value the reports need.  That
measures table has one row per report key, so it is small; it is written once
to the shared checkpoint folder and every per-key report, ranking and
overview reads it.  The section ranking reads its winners' line ids from the
same table and fetches just those sections' text.

Long rows are ``(report, semester, dimension, value)``; ``dimension`` is the
report's second column (null for per-semester reports) and ``value`` its last
column as a double.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotscope.functions.measures import truncated_utilization
from slotscope.functions.text import building_of, joined_key
from slotscope.functions.weekdays import DAY_ORDER, meeting_letters, weekday_name
from slotscope.operators import filters as flt
from slotscope.operators.ranking import top_distinct
from slotscope.session import materialize

ALL_CLASS_GRAINS = ("building", "dept", "course", "time_slot", "semester", "weekday", "enrollment")

# Each fan-out entry is one string: a tag letter naming the grain, then the
# dimension value.  A lower-case tag marks a null dimension.  Plain string
# entries keep the fan-out inside whole-stage codegen (a lambda over an array
# of structs would not be), and the tag is decoded after the aggregate, on the
# small result.
GRAIN_TAGS = {
    "building": "B",
    "dept": "D",
    "course": "C",
    "time_slot": "T",
    "semester": "S",
    "weekday": "W",
    "enrollment": "E",
}
ENTRY_SEP = "\u0001"


def _tagged(grain: str, dimension: Column | None) -> Column:
    tag = GRAIN_TAGS[grain]
    if dimension is None:
        return F.lit(tag.lower())
    return F.when(dimension.isNull(), F.lit(tag.lower())).otherwise(F.concat(F.lit(tag), dimension))


def _grain_entries(grains: tuple[str, ...]) -> Column:
    """Array of tagged entries for every grain a scheduled row belongs to."""
    fixed = {
        "building": building_of(F.col("location")),
        "dept": F.col("dept"),
        "course": F.col("course"),
        "time_slot": F.col("time_slot"),
        "semester": None,
    }
    entries = F.array(*[_tagged(g, fixed[g]) for g in grains if g in fixed])
    if "enrollment" in grains:
        # Sections with enrollment >= 0, keyed by that enrollment, for the
        # ranking of individual sections.
        by_enrollment = F.when(
            F.col("enrolled") >= 0, F.array(F.concat(F.lit("E"), F.col("enrolled").cast("string")))
        ).otherwise(F.array().cast("array<string>"))
        entries = F.concat(entries, by_enrollment)
    if "weekday" not in grains:
        return entries
    # One entry per weekly meeting ("WM", "WW", ...), only for lines without
    # surplus fields; repeated letters stay repeated.
    letters = F.regexp_replace(meeting_letters(F.col("days")), f"[^{DAY_ORDER}]", "")
    spread = F.regexp_replace(letters, "(.)", f"W$1{ENTRY_SEP}")
    meetings = F.array_remove(F.split(spread, ENTRY_SEP, -1), "")
    weekly = F.when(F.col("n_fields") <= 11, meetings).otherwise(F.array().cast("array<string>"))
    return F.concat(entries, weekly)


def _decode_grain(entry: Column) -> tuple[Column, Column]:
    """Grain name and dimension value of a tagged entry."""
    tag = F.substring(entry, 1, 1)
    pairs = []
    for grain, letter in GRAIN_TAGS.items():
        pairs += [F.lit(letter), F.lit(grain), F.lit(letter.lower()), F.lit(grain)]
    grain = F.element_at(F.create_map(*pairs), tag)
    value = F.substring(entry, 2, 1 << 30)
    dimension = (
        F.when(tag == F.lower(tag), F.lit(None).cast("string"))
        .when(tag == "W", weekday_name(value))
        .otherwise(value)
    )
    return grain, dimension


def class_measures(classes: DataFrame, grains: tuple[str, ...] = ALL_CLASS_GRAINS) -> DataFrame:
    """Per (semester, grain, dimension): every measure the per-key class
    reports read.  One scan, one fan-out, one partial + final aggregate whose
    buffers are all fixed-width numbers (hash aggregation, map-side combine).

    For the weekday grain, rows are meetings, so ``n_all`` counts meetings.
    The enrollment grain keys sections with enrollment >= 0 by that value;
    its ``last_line`` is the greatest line id holding the value.
    """
    enrolled = F.col("enrolled")
    utilization = truncated_utilization(enrolled, F.col("capacity"))
    valid_util = F.when((enrolled >= 0) & (F.col("capacity") != 0), utilization)
    narrow = F.col("n_fields") <= 11
    rows = flt.scheduled(classes).select(
        "line_id",
        "semester",
        enrolled.cast("bigint").alias("enrolled"),
        valid_util.alias("util"),
        (narrow & (enrolled >= 0) & flt.is_online()).alias("is_online"),
        (narrow & (enrolled >= 0) & F.col("course").contains("Seminar")).alias("is_seminar"),
        F.explode(_grain_entries(grains)).alias("_entry"),
    )
    nonneg = F.col("enrolled") >= 0
    measures = rows.groupBy("semester", "_entry").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count("enrolled").alias("n_known"),
        F.sum("enrolled").alias("sum_known"),
        F.count_if(nonneg).alias("n_nonneg"),
        F.sum(F.when(nonneg, F.col("enrolled"))).alias("sum_nonneg"),
        F.count("util").alias("n_util"),
        F.sum("util").alias("sum_util"),
        F.min_by("util", F.when(F.col("util").isNotNull(), F.col("line_id"))).alias("first_util"),
        F.count_if(F.col("is_online")).alias("n_online"),
        F.count_if(F.col("is_seminar")).alias("n_seminar"),
        F.max("line_id").alias("last_line"),
    )
    grain, dimension = _decode_grain(F.col("_entry"))
    return measures.select(
        "semester", grain.alias("grain"), dimension.alias("dimension"), *measures.columns[2:]
    )


def exam_measures(exams: DataFrame) -> DataFrame:
    """Per (semester, grain, dimension): the number of valid exam listings,
    for the building, department and semester grains, in one pass."""
    entries = F.array(
        F.struct(F.lit("building").alias("grain"), building_of(F.col("location")).alias("dimension")),
        F.struct(F.lit("dept").alias("grain"), F.col("dept").alias("dimension")),
        F.struct(F.lit("semester").alias("grain"), F.lit(None).cast("string").alias("dimension")),
    )
    rows = flt.valid_exams(exams).select("semester", F.explode(entries).alias("_g"))
    keys = ["semester", F.col("_g.grain").alias("grain"), F.col("_g.dimension").alias("dimension")]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_exams"))


def _long(report: str, df: DataFrame, dimension: str | None, value: str) -> DataFrame:
    dim = F.col(dimension) if dimension else F.lit(None).cast("string")
    return df.select(
        F.lit(report).alias("report"),
        F.col("semester"),
        dim.alias("dimension"),
        F.col(value).cast("double").alias("value"),
    )


def _from_measures(m: DataFrame, report: str, grain: str, keep: Column, value: Column) -> DataFrame:
    rows = m.where((F.col("grain") == grain) & keep)
    dimension = "dimension" if grain != "semester" else None
    return _long(report, rows.withColumn("_v", value), dimension, "_v")


def _top_from_measures(
    m: DataFrame, report: str, grain: str, keep: Column, value: Column, k: int
) -> DataFrame:
    rows = m.where((F.col("grain") == grain) & keep).select(
        "semester", "dimension", value.alias("_v")
    )
    best = top_distinct(rows, "_v", ["semester", "dimension"], joined_key("semester", "dimension"), k)
    return _long(report, best, "dimension", "_v")


def _top_sections(m: DataFrame, classes: DataFrame, k: int) -> DataFrame:
    """The k largest sections, one per distinct enrollment (greatest line id
    on ties), read off the measures: the k winning line ids are taken to the
    driver (at most k numbers) and the winners' text is fetched with a literal
    ``IN`` filter, which Parquet pushes down to skip row groups."""
    best = (
        m.where(F.col("grain") == "enrollment")
        .groupBy(F.col("dimension").cast("bigint").alias("enrollment"))
        .agg(F.max("last_line").alias("last_line"))
        .orderBy(F.col("enrollment").desc())
        .limit(k)
    )
    ids = [row["last_line"] for row in best.collect()]
    return classes.where(F.col("line_id").isin(ids)).select(
        "semester", "course", F.col("enrolled").cast("bigint").alias("enrollment")
    )


def class_reports_long(classes: DataFrame, k: int = 10) -> DataFrame:
    """The seventeen class reports as one long result.

    Runs one job now: the measures aggregate, stored in the shared folder.
    """
    m = materialize(class_measures(classes), "class-measures", partition_by=["grain"])
    n_all, n_known, n_nonneg, n_util = (F.col(c) for c in ["n_all", "n_known", "n_nonneg", "n_util"])
    first_util = F.col("first_util")
    parts = [
        _from_measures(m, "course_utilization", "course", n_util > 0, first_util),
        _from_measures(m, "weekday_meetings", "weekday", n_all > 0, n_all),
        _top_from_measures(m, "top_time_slots", "time_slot", n_all > 0, n_all, k),
        _from_measures(m, "buildings_at_capacity", "building", (n_util > 0) & (first_util >= 1), first_util),
        _top_from_measures(m, "top_building_utilization", "building", n_util > 0, F.col("sum_util"), k),
        _from_measures(m, "courses_at_capacity", "course", (n_util > 0) & (first_util >= 1), first_util),
        _long("top_course_enrollment", _top_sections(m, classes, k), "course", "enrollment"),
        _from_measures(m, "department_utilization", "dept", n_util > 0, F.col("sum_util")),
        _top_from_measures(m, "top_department_enrollment", "dept", n_nonneg > 0, F.col("sum_nonneg"), k),
        _from_measures(m, "building_sections", "building", n_all > 0, n_all),
        _from_measures(m, "building_students_served", "building", n_known > 0, F.col("sum_known")),
        _from_measures(m, "department_sections", "dept", n_nonneg > 0, n_nonneg),
        _from_measures(m, "online_sections", "semester", F.col("n_online") > 0, F.col("n_online")),
        _from_measures(m, "seminar_sections", "semester", F.col("n_seminar") > 0, F.col("n_seminar")),
        _from_measures(m, "department_enrollment", "dept", n_nonneg > 0, F.col("sum_nonneg")),
        _top_from_measures(m, "top_building_enrollment", "building", n_nonneg > 0, F.col("sum_nonneg"), k),
        _from_measures(m, "time_slot_sections", "time_slot", n_all > 0, n_all),
    ]
    return reduce(DataFrame.unionByName, parts)


def exam_reports_long(exams: DataFrame) -> DataFrame:
    """The three exam reports as one long result, from one exam aggregate
    (stored once, like the class measures)."""
    m = materialize(exam_measures(exams), "exam-measures", partition_by=["grain"])
    parts = [
        _from_measures(m, "building_exams", "building", F.lit(True), F.col("n_exams")),
        _from_measures(m, "semester_exams", "semester", F.lit(True), F.col("n_exams")),
        _from_measures(m, "department_exams", "dept", F.lit(True), F.col("n_exams")),
    ]
    return reduce(DataFrame.unionByName, parts)


def all_schedule_reports(classes: DataFrame, exams: DataFrame, k: int = 10) -> DataFrame:
    """The twenty class and exam reports as one long result."""
    return class_reports_long(classes, k).unionByName(exam_reports_long(exams))
