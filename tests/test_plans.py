"""Plan shapes: no Python in the hot path, bounded rankings, identical
answers under any shuffle partition count."""

from __future__ import annotations

import pytest

from slotscope import jobs

BATCH_QUERIES = [
    "ingest_class_schedule", "course_utilization", "weekday_meetings", "top_time_slots",
    "buildings_at_capacity", "top_building_utilization", "courses_at_capacity", "top_course_enrollment",
    "department_utilization", "top_department_enrollment", "building_sections", "building_students_served",
    "department_sections", "online_sections", "seminar_sections", "department_enrollment",
    "top_building_enrollment", "time_slot_sections", "building_exams", "semester_exams", "department_exams",
    "all_schedule_reports", "stored_class_reports", "stored_exam_reports", "semester_overview",
    "department_overview", "building_overview", "departments_without_exams", "weekday_time_grid",
    "room_double_bookings", "room_occupancy", "class_line_rejects", "exam_line_rejects", "schedule_quality_profile",
    "redelivered_files", "merge_schedule_deliveries", "load_saved_report", "rank_saved_report",
    "scheduled_sections", "section_weekdays", "section_utilization", "building_utilization_first",
    "top_course_utilization", "department_enrollment_rollup", "distinct_courses_per_department",
    "approx_distinct_courses_per_department", "top_departments_per_semester", "term_enrollment_trend",
    "overfull_sections", "building_weekday_meetings", "utilization_quantiles_by_building",
    "frequent_course_titles", "exam_seat_demand", "relocate_overfull_sections", "late_deliveries",
    "copied_term_schedules", "saved_report_changes",
]

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_plan(spark, tiny_dir, name):
    plan = _plan(getattr(jobs, name)(spark, tiny_dir))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "name",
    ["top_time_slots", "top_building_utilization", "top_course_enrollment", "top_department_enrollment",
     "top_building_enrollment", "top_course_utilization"],
)
def test_rankings_take_ordered(spark, tiny_dir, name):
    assert "TakeOrderedAndProject" in _plan(getattr(jobs, name)(spark, tiny_dir))


def test_scan_reads_only_needed_columns(spark, tiny_dir):
    plan = _plan(jobs.department_enrollment(spark, tiny_dir))
    assert "ReadSchema: struct<value:string>" in plan


@pytest.mark.parametrize(
    "name", ["course_utilization", "top_building_enrollment", "weekday_meetings", "all_schedule_reports",
             "room_double_bookings"]
)
def test_same_answer_for_any_partition_count(spark, small_dir, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(sorted(map(tuple, getattr(jobs, name)(spark, small_dir).collect()), key=str))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_all_reports_read_lines_only_to_fetch_ranked_sections(spark, tiny_dir):
    """After the single measures pass, the long result reads the stored
    measures and fetches the ranked sections by a pushed-down id filter."""
    plan = _plan(jobs.all_schedule_reports(spark, tiny_dir))
    line_scans = [line for line in plan.splitlines() if "FileScan" in line and "section_lines" in line]
    assert len(line_scans) == 1
    assert "In(line_id" in line_scans[0]
