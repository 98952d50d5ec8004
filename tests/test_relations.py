"""Relations that must hold between reports, on regular and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from slotscope import jobs


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def _by(df, keys, value):
    return {tuple(r[k] for k in keys): r[value] for r in df.collect()}


def _per_semester(df, value):
    return _by(df.groupBy("semester").agg(F.sum(value).alias("v")), ["semester"], "v")


def test_exam_counts_add_up(spark, folder):
    semesters = _by(jobs.semester_exams(spark, folder), ["semester"], "n_exams")
    assert _per_semester(jobs.building_exams(spark, folder), "n_exams") == semesters
    assert _per_semester(jobs.department_exams(spark, folder), "n_exams") == semesters


def test_every_exam_line_is_valid_or_rejected_once(spark, folder):
    lines = jobs.ingest_exam_schedule(spark, folder).count()
    valid = sum(_by(jobs.semester_exams(spark, folder), ["semester"], "n_exams").values())
    rejects = jobs.exam_line_rejects(spark, folder)
    assert rejects.select("line_id").distinct().count() == rejects.count()
    assert valid + rejects.count() == lines


def test_building_and_slot_totals_agree(spark, folder):
    assert _per_semester(jobs.building_sections(spark, folder), "n_sections") == _per_semester(
        jobs.time_slot_sections(spark, folder), "n_sections"
    )


def test_department_keys(spark, folder):
    sections = set(_by(jobs.department_sections(spark, folder), ["semester", "dept"], "n_sections"))
    enrollment = set(_by(jobs.department_enrollment(spark, folder), ["semester", "dept"], "enrollment"))
    utilization = set(_by(jobs.department_utilization(spark, folder), ["semester", "dept"], "utilization"))
    assert sections == enrollment
    assert utilization <= sections


def test_rankings_are_the_top_of_their_reports(spark, folder):
    for ranking, report, keys, value in [
        ("top_time_slots", "time_slot_sections", ["semester", "time_slot"], "n_sections"),
        ("top_department_enrollment", "department_enrollment", ["semester", "dept"], "enrollment"),
    ]:
        full = _by(getattr(jobs, report)(spark, folder), keys, value)
        top = getattr(jobs, ranking)(spark, folder).collect()
        scores = sorted(set(full.values()), reverse=True)[:10]
        assert [r[value] for r in top] == scores
        for r in top:
            tied = [k for k, v in full.items() if v == r[value]]
            best = max(tied, key=lambda k: "_".join(p for p in k if p is not None).encode("utf-8"))
            assert tuple(r[k] for k in keys) == best


def test_utilization_is_whole_and_at_capacity_is_at_least_one(spark, folder):
    for name in ["course_utilization", "department_utilization", "buildings_at_capacity"]:
        values = [r["utilization"] for r in getattr(jobs, name)(spark, folder).collect()]
        assert all(float(v).is_integer() for v in values)
    assert all(r["utilization"] >= 1 for r in jobs.courses_at_capacity(spark, folder).collect())


def test_grid_sums_to_weekday_meetings(spark, folder):
    grid = jobs.weekday_time_grid(spark, folder).groupBy("semester", "weekday").agg(
        F.sum("n_meetings").alias("n")
    )
    assert _by(grid, ["semester", "weekday"], "n") == _by(
        jobs.weekday_meetings(spark, folder), ["semester", "weekday"], "n_meetings"
    )


def test_rollup_levels_add_up(spark, folder):
    rows = jobs.department_enrollment_rollup(spark, folder).collect()
    total = [r for r in rows if r["level"] == "total"]
    semesters = [r for r in rows if r["level"] == "semester"]
    departments = [r for r in rows if r["level"] == "department"]
    assert len(total) == 1
    assert sum(r["n_sections"] for r in semesters) == total[0]["n_sections"]
    assert sum(r["n_sections"] for r in departments) == total[0]["n_sections"]
    assert sum(r["enrollment"] or 0 for r in departments) == (total[0]["enrollment"] or 0)
