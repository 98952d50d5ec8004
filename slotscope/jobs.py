"""Each query as a job of ``(spark, folder)``: read the tables it needs from a
data folder and return its result as a lazy DataFrame.

A data folder holds one Parquet table per name (``section_lines.parquet``,
``exam_lines.parquet``, ``class_sections.parquet``, ``exam_sittings.parquet``,
``saved_reports.parquet``, ``terms.parquet``).  Nothing here collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotscope.plans import class_reports as cr
from slotscope.plans import deliveries as dl
from slotscope.plans import exam_reports as er
from slotscope.plans import learning
from slotscope.plans import overviews as ov
from slotscope.plans import quality as qa
from slotscope.plans import report_suite as suite
from slotscope.plans import exam_timetable, habits, renamed_courses as renames, room_moves, rooms
from slotscope.plans import saved_reports as saved
from slotscope.plans import typed_sections as typed
from slotscope.sources.ingest import (
    class_fields,
    parse_class_lines,
    parse_exam_lines,
    typed_sections_as_classes,
)
from slotscope.sources.tables import read_lines, read_table
from slotscope.streaming import catchup


def class_rows(spark: SparkSession, folder: str, numbered: bool = True) -> DataFrame:
    """Typed class rows parsed from the folder's delivered class lines.

    Jobs that need no order of the lines pass ``numbered=False``, which spares
    text files a stored copy."""
    return parse_class_lines(read_lines(spark, folder, "section_lines", numbered))


def exam_rows(spark: SparkSession, folder: str, numbered: bool = True) -> DataFrame:
    """Typed exam rows parsed from the folder's delivered exam lines."""
    return parse_exam_lines(read_lines(spark, folder, "exam_lines", numbered))


# --- ingestion -------------------------------------------------------------


def ingest_class_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered class line as one typed section row."""
    return class_rows(spark, folder)


def ingest_exam_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered exam line as one typed exam row."""
    return exam_rows(spark, folder)


# --- the twenty reports over delivered lines ------------------------------


def course_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Per semester and course, the utilization of the course's first valid section."""
    return cr.course_utilization(class_rows(spark, folder))


def weekday_meetings(spark: SparkSession, folder: str) -> DataFrame:
    """Per semester and weekday, the weekly meetings implied by scheduled day codes."""
    return cr.weekday_meetings(class_rows(spark, folder, numbered=False))


def top_time_slots(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest semester and time-slot pairs, one per distinct section count."""
    return cr.top_time_slots(class_rows(spark, folder, numbered=False))


def buildings_at_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Buildings whose first valid section of a semester is full or over-full."""
    return cr.buildings_at_capacity(class_rows(spark, folder))


def top_building_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest summed building utilizations, one per distinct sum."""
    return cr.top_building_utilization(class_rows(spark, folder, numbered=False))


def courses_at_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Courses whose first valid section of a semester is full or over-full."""
    return cr.courses_at_capacity(class_rows(spark, folder))


def top_course_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest individual sections, one per distinct enrollment."""
    return cr.top_course_enrollment(class_rows(spark, folder))


def department_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Per semester and department, the summed truncated utilization."""
    return cr.department_utilization(class_rows(spark, folder, numbered=False))


def top_department_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest department enrollments, one per distinct total."""
    return cr.top_department_enrollment(class_rows(spark, folder, numbered=False))


def building_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Per semester and building, the scheduled sections held there."""
    return cr.building_sections(class_rows(spark, folder, numbered=False))


def building_students_served(spark: SparkSession, folder: str) -> DataFrame:
    """Per semester and building, enrollment served, negative values included."""
    return cr.building_students_served(class_rows(spark, folder, numbered=False))


def department_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Per semester and department, scheduled sections with enrollment >= 0."""
    return cr.department_sections(class_rows(spark, folder, numbered=False))


def online_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Per semester, scheduled online sections from lines without surplus fields."""
    return cr.online_sections(class_rows(spark, folder, numbered=False))


def seminar_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Per semester, scheduled sections with 'Seminar' in the title."""
    return cr.seminar_sections(class_rows(spark, folder, numbered=False))


def department_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """Per semester and department, total enrollment of scheduled sections."""
    return cr.department_enrollment(class_rows(spark, folder, numbered=False))


def top_building_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest building enrollments (enrollment >= 0), one per total."""
    return cr.top_building_enrollment(class_rows(spark, folder, numbered=False))


def time_slot_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Per semester and time slot, the scheduled sections."""
    return cr.time_slot_sections(class_rows(spark, folder, numbered=False))


def building_exams(spark: SparkSession, folder: str) -> DataFrame:
    """Per semester and building, the valid exam listings held there."""
    return er.building_exams(exam_rows(spark, folder, numbered=False))


def semester_exams(spark: SparkSession, folder: str) -> DataFrame:
    """Per semester, the valid exam listings."""
    return er.semester_exams(exam_rows(spark, folder, numbered=False))


def department_exams(spark: SparkSession, folder: str) -> DataFrame:
    """Per semester and department, the valid exam listings it sets."""
    return er.department_exams(exam_rows(spark, folder, numbered=False))


# --- all reports in one run ------------------------------------------------


def all_schedule_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty reports over delivered lines, as one long tagged result."""
    return suite.all_schedule_reports(class_rows(spark, folder), exam_rows(spark, folder, numbered=False))


def stored_class_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The seventeen class reports over the typed class table."""
    sections = typed_sections_as_classes(read_table(spark, folder, "class_sections"))
    return suite.class_reports_long(sections)


def stored_exam_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The three exam reports over the typed exam table."""
    return suite.exam_reports_long(read_table(spark, folder, "exam_sittings"))


# --- overviews across class and exam reports -------------------------------


def semester_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per semester: sections, enrollment, online, seminar, exams."""
    return ov.semester_overview(class_rows(spark, folder, numbered=False), exam_rows(spark, folder, numbered=False))


def department_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per semester and department: sections, enrollment, utilization, exams."""
    return ov.department_overview(class_rows(spark, folder, numbered=False), exam_rows(spark, folder, numbered=False))


def building_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per semester and building: sections, students served, exams hosted."""
    return ov.building_overview(class_rows(spark, folder, numbered=False), exam_rows(spark, folder, numbered=False))


def departments_without_exams(spark: SparkSession, folder: str) -> DataFrame:
    """Departments with sections in a semester with exams but none of their own."""
    return ov.departments_without_exams(class_rows(spark, folder, numbered=False), exam_rows(spark, folder, numbered=False))


def weekday_time_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly meetings per semester, weekday and time slot."""
    return cr.weekday_time_grid(class_rows(spark, folder, numbered=False))


# --- rooms -----------------------------------------------------------------


def room_double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of sections in the same room, semester and slot on a shared weekday."""
    lines = read_lines(spark, folder, "section_lines")
    return rooms.room_double_bookings(class_fields(lines, keep=["value"]))


def room_conflict_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Sections linked by chains of double bookings, grouped for resolution."""
    lines = read_lines(spark, folder, "section_lines")
    return rooms.room_conflict_groups(class_fields(lines, keep=["value"]))


def relocate_overfull_sections(spark: SparkSession, folder: str) -> DataFrame:
    """A larger free room in the same building for every section that overflows its own."""
    return rooms.relocate_overfull_sections(_sections(spark, folder))


def room_reassignment(spark: SparkSession, folder: str) -> DataFrame:
    """One plan that moves every overfull section it can, with no room promised twice."""
    return room_moves.room_reassignment(_sections(spark, folder))


def free_room_stretches(spark: SparkSession, folder: str) -> DataFrame:
    """The longest run of free hours per semester, room and weekday."""
    return rooms.free_room_stretches(_sections(spark, folder))


def room_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rooms in use and sections meeting per building, weekday and slot."""
    lines = read_lines(spark, folder, "section_lines", numbered=False)
    return rooms.room_occupancy(class_fields(lines, keep=["value"]))


# --- data quality and deliveries -------------------------------------------


def class_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Class lines the enrollment reports cannot use, with the first broken rule."""
    return qa.class_line_rejects(read_lines(spark, folder, "section_lines"))


def exam_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Exam lines the exam reports cannot use, with the first broken rule."""
    return qa.exam_line_rejects(read_lines(spark, folder, "exam_lines"))


def schedule_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per semester label, lines and how many break each cleaning rule."""
    return qa.schedule_quality_profile(class_rows(spark, folder, numbered=False))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files delivered more than once, and whether the last delivery changed them."""
    return dl.redelivered_files(
        read_lines(spark, folder, "section_lines"), read_lines(spark, folder, "exam_lines")
    )


def merge_schedule_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The current class schedule: each file's latest delivery, parsed."""
    return dl.current_schedule(read_lines(spark, folder, "section_lines"))


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Class schedule files first delivered after their term began, with the delay."""
    return dl.late_deliveries(read_lines(spark, folder, "section_lines"), read_table(spark, folder, "terms"))


def schedule_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The class schedule of its term as known when each exam file arrived."""
    return dl.schedule_as_of(
        read_lines(spark, folder, "section_lines", numbered=False), read_lines(spark, folder, "exam_lines", numbered=False)
    )


# --- saved reports ---------------------------------------------------------


def load_saved_report(spark: SparkSession, folder: str) -> DataFrame:
    """Saved report lines read back as semester, dimension and score."""
    return saved.load_saved_report(read_table(spark, folder, "saved_reports"))


def rank_saved_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved report, the ten highest distinct scores."""
    return saved.rank_saved_report(read_table(spark, folder, "saved_reports"))


def saved_report_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each run of a saved report added, removed or changed."""
    return saved.saved_report_changes(read_table(spark, folder, "saved_reports"))


# --- typed class and exam tables -------------------------------------------


def _sections(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's typed class table."""
    return read_table(spark, folder, "class_sections")


def scheduled_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sections with a known location, day code and time slot."""
    return typed.scheduled_sections(_sections(spark, folder))


def section_weekdays(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sections expanded into one row per weekly meeting."""
    return typed.section_weekdays(_sections(spark, folder))


def section_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed section with its building and truncated utilization."""
    return typed.section_utilization(_sections(spark, folder))


def building_utilization_first(spark: SparkSession, folder: str) -> DataFrame:
    """Per semester and building, the first valid section's utilization."""
    return cr.building_utilization_first(typed_sections_as_classes(_sections(spark, folder)))


def top_course_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest summed course utilizations, one per distinct sum."""
    return typed.top_course_utilization(_sections(spark, folder))


def department_enrollment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollment and sections per department, with semester and grand totals."""
    return typed.department_enrollment_rollup(_sections(spark, folder))


def distinct_courses_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """Per semester and department, sections and distinct course titles."""
    return typed.distinct_courses_per_department(_sections(spark, folder))


def approx_distinct_courses_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """Per semester and department, estimated distinct course titles."""
    return typed.approx_distinct_courses_per_department(_sections(spark, folder))


def top_departments_per_semester(spark: SparkSession, folder: str) -> DataFrame:
    """Within each semester, the departments ranked three or better."""
    return typed.top_departments_per_semester(_sections(spark, folder))


def term_enrollment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Sections and enrollment per term in calendar order, with the change."""
    return typed.term_enrollment_trend(_sections(spark, folder))


def copied_term_schedules(spark: SparkSession, folder: str) -> DataFrame:
    """For each term, the earlier term that most of its sections were copied from."""
    return typed.copied_term_schedules(_sections(spark, folder))


def overfull_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled sections at or beyond a positive capacity, with the excess."""
    return typed.overfull_sections(_sections(spark, folder))


def building_weekday_meetings(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly meetings per semester, building and weekday."""
    return typed.building_weekday_meetings(_sections(spark, folder))


def utilization_quantiles_by_building(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile utilization per building."""
    return typed.utilization_quantiles_by_building(_sections(spark, folder))


def frequent_course_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Course titles holding at least one in a thousand scheduled sections."""
    return typed.frequent_course_titles(_sections(spark, folder))


def renamed_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Course titles that a department replaced by a slightly different one."""
    return renames.renamed_courses(_sections(spark, folder))


def department_habits(spark: SparkSession, folder: str) -> DataFrame:
    """Buildings, day codes and time slots that a department comes back to, term after term."""
    return habits.department_habits(_sections(spark, folder))


def exam_seat_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Per semester and building, valid exams, seats needed and the largest exam."""
    return typed.exam_seat_demand(read_table(spark, folder, "exam_sittings"))


def exam_slots(spark: SparkSession, folder: str) -> DataFrame:
    """An exam timetable per semester in which no room or department has two exams at once."""
    return exam_timetable.exam_slots(read_table(spark, folder, "exam_sittings"))


# --- streaming jobs, caught up over a data folder ---------------------------

stream_ingest_class_schedule = catchup.stream_ingest_class_schedule
stream_department_enrollment = catchup.stream_department_enrollment
stream_missing_files = catchup.stream_missing_files
stream_building_sections = catchup.stream_building_sections
stream_weekday_meetings = catchup.stream_weekday_meetings
stream_semester_exams = catchup.stream_semester_exams
stream_top_department_enrollment = catchup.stream_top_department_enrollment
daily_arrivals = catchup.daily_arrivals


# --- learning jobs -----------------------------------------------------------


def enrollment_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted enrollment of the latest term's sections, learned from earlier terms."""
    return learning.enrollment_forecast(_sections(spark, folder))


def full_section_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each latest-term section fills to capacity."""
    return learning.full_section_classifier(_sections(spark, folder))


def building_usage_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Buildings clustered by their weekly profile of meetings."""
    return learning.building_usage_clusters(class_rows(spark, folder, numbered=False))
