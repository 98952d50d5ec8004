"""The seventeen class-schedule reports, as DataFrame -> DataFrame plans.

Every report takes ``classes``: typed class rows with ``line_id`` (or a typed
table's ``row_id`` renamed to it), ``n_fields``, ``semester``, ``dept``,
``location``, ``days``, ``time_slot``, ``course``, ``enrolled`` and
``capacity``.  Text keys are compared exactly (untrimmed, case kept).

Shapes of the plans:

* per-key reports: scan -> filter -> partial HashAggregate -> exchange on the
  key -> final HashAggregate;
* first-row reports: the same with ``min_by(value, line_id)``;
* rankings: the aggregate, then one row per distinct score and a
  ``TakeOrderedAndProject`` of ten rows;
* the section ranking: ``max(line_id)`` per enrollment value (hash
  aggregate, no row sorted), the ten best, and their rows fetched by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotscope.operators import aggregate as agg
from slotscope.operators import filters as flt
from slotscope.operators.derive import explode_weekdays, with_building, with_utilization
from slotscope.operators.ranking import top_distinct_rows, top_groups

TOP_K = 10


def _valid_utilization_rows(classes: DataFrame) -> DataFrame:
    """Scheduled rows with enrollment >= 0 and a nonzero capacity, with their
    truncated utilization."""
    rows = flt.capacity_nonzero(flt.enrolled_nonneg(flt.scheduled(classes)))
    return with_utilization(rows)


def course_utilization(classes: DataFrame) -> DataFrame:
    """Per semester and course, the utilization of the course's first valid
    section (smallest ``line_id``); later sections are ignored."""
    rows = _valid_utilization_rows(classes)
    return agg.first_by(rows, ["semester", "course"], "utilization", "utilization")


def courses_at_capacity(classes: DataFrame) -> DataFrame:
    """Courses whose first valid section is full or over-full (threshold
    applied after the first section is chosen)."""
    return flt.at_least(course_utilization(classes), "utilization", 1)


def building_utilization_first(classes: DataFrame) -> DataFrame:
    """Per semester and building, the utilization of the first valid section."""
    rows = with_building(_valid_utilization_rows(classes))
    return agg.first_by(rows, ["semester", "building"], "utilization", "utilization")


def buildings_at_capacity(classes: DataFrame) -> DataFrame:
    """Buildings whose first valid section is full or over-full."""
    return flt.at_least(building_utilization_first(classes), "utilization", 1)


def building_utilization_sum(classes: DataFrame) -> DataFrame:
    """Per semester and building, the sum of truncated per-section
    utilizations (neither a mean nor a ratio of sums)."""
    rows = with_building(_valid_utilization_rows(classes))
    return agg.sum_double_by(rows, ["semester", "building"], "utilization", "utilization")


def top_building_utilization(classes: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k highest summed building utilizations, one building per distinct
    sum, ranked across all semesters."""
    return top_groups(building_utilization_sum(classes), ["semester", "building"], "utilization", k)


def department_utilization(classes: DataFrame) -> DataFrame:
    """Per semester and department, the sum of truncated utilizations."""
    rows = _valid_utilization_rows(classes)
    return agg.sum_double_by(rows, ["semester", "dept"], "utilization", "utilization")


def weekday_meetings(classes: DataFrame) -> DataFrame:
    """Per semester and weekday, weekly meetings implied by the day codes of
    scheduled sections from lines without surplus fields."""
    rows = flt.max_fields(flt.scheduled(classes)).select("semester", "days")
    meetings = explode_weekdays(rows)
    return agg.count_by(meetings, ["semester", "weekday"], "n_meetings")


def weekday_time_grid(classes: DataFrame) -> DataFrame:
    """Weekly meetings per semester, weekday and time slot."""
    rows = flt.max_fields(flt.scheduled(classes)).select("semester", "days", "time_slot")
    meetings = explode_weekdays(rows)
    return agg.count_by(meetings, ["semester", "weekday", "time_slot"], "n_meetings")


def time_slot_sections(classes: DataFrame) -> DataFrame:
    """Per semester and time slot, the number of scheduled sections."""
    return agg.count_by(flt.scheduled(classes), ["semester", "time_slot"], "n_sections")


def top_time_slots(classes: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k busiest semester and time-slot pairs, one per distinct count."""
    return top_groups(time_slot_sections(classes), ["semester", "time_slot"], "n_sections", k)


def top_course_enrollment(classes: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k largest individual sections by enrollment, one per distinct
    value; among equal values the section with the greatest ``line_id``.

    Runs the small ranking job now and returns the winners' rows lazily."""
    rows = flt.enrolled_nonneg(flt.scheduled(classes)).select(
        "line_id", "semester", "course", F.col("enrolled").cast("bigint").alias("enrollment")
    )
    return top_distinct_rows(rows, "enrollment", ["semester", "course"], k)


def building_sections(classes: DataFrame) -> DataFrame:
    """Per semester and building, the number of scheduled sections."""
    rows = with_building(flt.scheduled(classes))
    return agg.count_by(rows, ["semester", "building"], "n_sections")


def building_students_served(classes: DataFrame) -> DataFrame:
    """Per semester and building, total enrollment, negative values included."""
    rows = with_building(flt.enrolled_known(flt.scheduled(classes)))
    return agg.sum_by(rows, ["semester", "building"], "enrolled", "enrollment")


def building_enrollment(classes: DataFrame) -> DataFrame:
    """Per semester and building, total non-negative enrollment."""
    rows = with_building(flt.enrolled_nonneg(flt.scheduled(classes)))
    return agg.sum_by(rows, ["semester", "building"], "enrolled", "enrollment")


def top_building_enrollment(classes: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k highest building enrollments (non-negative rows only), one
    building per distinct total, ranked across all semesters."""
    return top_groups(building_enrollment(classes), ["semester", "building"], "enrollment", k)


def department_sections(classes: DataFrame) -> DataFrame:
    """Per semester and department, scheduled sections with enrollment >= 0."""
    rows = flt.enrolled_nonneg(flt.scheduled(classes))
    return agg.count_by(rows, ["semester", "dept"], "n_sections")


def department_enrollment(classes: DataFrame) -> DataFrame:
    """Per semester and department, total enrollment of scheduled sections
    with enrollment >= 0."""
    rows = flt.enrolled_nonneg(flt.scheduled(classes))
    return agg.sum_by(rows, ["semester", "dept"], "enrolled", "enrollment")


def top_department_enrollment(classes: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k highest department enrollments, one department per distinct
    total, ranked across all semesters (never per semester)."""
    return top_groups(department_enrollment(classes), ["semester", "dept"], "enrollment", k)


def online_sections(classes: DataFrame) -> DataFrame:
    """Per semester, scheduled online sections with enrollment >= 0 from lines
    without surplus fields; semesters with none have no row."""
    rows = flt.online(flt.enrolled_nonneg(flt.max_fields(flt.scheduled(classes))))
    return agg.count_by(rows, ["semester"], "n_sections")


def seminar_sections(classes: DataFrame) -> DataFrame:
    """Per semester, the number (not the enrollment) of scheduled sections
    whose title contains ``Seminar``, from lines without surplus fields."""
    rows = flt.title_contains(flt.enrolled_nonneg(flt.max_fields(flt.scheduled(classes))))
    return agg.count_by(rows, ["semester"], "n_sections")
