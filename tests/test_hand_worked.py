"""All twenty reports on small hand-worked timetables.

The lines are made up for the test, apart from the names of their buildings;
each exercises one rule (see the notes).
Expected answers were worked out by hand from the report definitions.
"""

from __future__ import annotations

import datetime

import pytest

from slotscope.plans import class_reports as cr
from slotscope.plans import exam_reports as er
from slotscope.plans import report_suite as suite
from slotscope.sources.ingest import parse_class_lines, parse_exam_lines
from slotscope.sources.schemas import DELIVERED_LINES

# Invented class lines.  1-2: 90/40 is 2, 39/40 is 0, trailing commas ignored;
# 3-4: first section under capacity, later one over, forward and reversed
# ranges; 5: a comma in the title; 6: zero capacity, ARR is two Thursdays;
# 7: case-sensitive Online/Seminar, negative capacity, Sunday; 8: negative
# enrollment, M-WF loses Friday; 9-11: the three scheduling columns;
# 12: padded Online, MW-F gives no days.
CLASS_LINES = [
    "1,x,x,Fall 2015,CSE,Knox 20,MWF,9:00AM - 9:59AM,Algorithms,90,40",
    "2,x,x,Fall 2015,CSE,Knox 104,TR,9:00AM - 9:59AM,Algorithms,39,40,,",
    "3,x,x,Fall 2015,MTH,Baldy 1,M-F,1:00PM - 1:59PM,Calculus,10,30",
    "4,x,x,Fall 2015,MTH,Baldy 2,F-M,1:00PM - 1:59PM,Calculus,90,30",
    "5,x,x,Fall 2015,LAW,Obrian 1,S,9:00AM - 9:59AM,Seminar: Law, Ethics,20,20",
    "6,x,x,Fall 2015,ENG,Online,ARR,Before 8:00AM,Honors Seminar,15,0",
    "7,x,x,Fall 2015,ENG,online,U,Before 8:00AM,Proseminar,7,-2",
    "8,x,x,Fall 2015,CSE,Knox 20,M-WF,9:00AM - 9:59AM,Compilers,-1,40",
    "9,x,x,Fall 2015,CSE,UNKNOWN,M,9:00AM - 9:59AM,Dropped,500,10",
    "10,x,x,Fall 2015,CSE,Knox 20,unkwn,9:00AM - 9:59AM,Dropped,500,10",
    "11,x,x,Fall 2015,CSE,Knox 20,M,,Dropped,500,10",
    "12,x,x,Spring 2016,CSE,Online ,MW-F,Before 8:00AM,Databases,30,30",
]

# Invented exam lines: 2 needs trimming, 3 keeps Unknown, 4 has an empty
# building; 5 (negative), 6 (TBA) and 7 (15 fields) are invalid.
EXAM_LINES = [
    "1,x,x,Fall 2015,CSE,Knox 20,x,x,x,x,x,x,80,x",
    "2,x,x, Fall 2015 , CSE ,Knox 104,x,x,x,x,x,x, 0 ,x",
    "3,x,x,Fall 2015,MTH,Unknown,x,x,x,x,x,x,25",
    "4,x,x,Fall 2015,MTH, Baldy 1,x,x,x,x,x,x,25,x,,",
    "5,x,x,Fall 2015,CSE,Knox 20,x,x,x,x,x,x,-1,x",
    "6,x,x,Fall 2015,CSE,Knox 20,x,x,x,x,x,x,TBA,x",
    "7,x,x,Fall 2015,CSE,Knox 20,x,x,x,x,x,x,10,x,x",
    "8,x,x,Spring 2016,PHY,Nsc 201,x,x,x,x,x,x,+7,x",
]

F15, S16 = "Fall 2015", "Spring 2016"

EXPECTED = {
    "course_utilization": {(F15, "Algorithms"): 2.0, (F15, "Calculus"): 0.0, (F15, "Proseminar"): -3.0,
                           (F15, "Seminar: Law"): 1.0, (S16, "Databases"): 1.0},
    "weekday_meetings": {(F15, "Monday"): 3, (F15, "Tuesday"): 3, (F15, "Wednesday"): 3,
                         (F15, "Thursday"): 4, (F15, "Friday"): 2, (F15, "Sunday"): 1},
    "buildings_at_capacity": {(F15, "Knox"): 2.0, (F15, "Obrian"): 1.0, (S16, "Online"): 1.0},
    "courses_at_capacity": {(F15, "Algorithms"): 2.0, (F15, "Seminar: Law"): 1.0, (S16, "Databases"): 1.0},
    "department_utilization": {(F15, "CSE"): 2.0, (F15, "ENG"): -3.0, (F15, "LAW"): 1.0,
                               (F15, "MTH"): 3.0, (S16, "CSE"): 1.0},
    "building_sections": {(F15, "Baldy"): 2, (F15, "Knox"): 3, (F15, "Obrian"): 1, (F15, "Online"): 1,
                          (F15, "online"): 1, (S16, "Online"): 1},
    "building_students_served": {(F15, "Baldy"): 100, (F15, "Knox"): 128, (F15, "Obrian"): 20,
                                 (F15, "Online"): 15, (F15, "online"): 7, (S16, "Online"): 30},
    "department_sections": {(F15, "CSE"): 2, (F15, "ENG"): 2, (F15, "LAW"): 1, (F15, "MTH"): 2, (S16, "CSE"): 1},
    "online_sections": {(F15,): 1, (S16,): 1},
    "seminar_sections": {(F15,): 1},
    "department_enrollment": {(F15, "CSE"): 129, (F15, "ENG"): 22, (F15, "LAW"): 20, (F15, "MTH"): 100,
                              (S16, "CSE"): 30},
    "time_slot_sections": {(F15, "1:00PM - 1:59PM"): 2, (F15, "9:00AM - 9:59AM"): 4,
                           (F15, "Before 8:00AM"): 2, (S16, "Before 8:00AM"): 1},
    "building_exams": {(F15, ""): 1, (F15, "Knox"): 2, (F15, "Unknown"): 1, (S16, "Nsc"): 1},
    "semester_exams": {(F15,): 4, (S16,): 1},
    "department_exams": {(F15, "CSE"): 2, (F15, "MTH"): 2, (S16, "PHY"): 1},
}

RANKINGS = {
    "top_time_slots": [(F15, "9:00AM - 9:59AM", 4), (F15, "Before 8:00AM", 2), (S16, "Before 8:00AM", 1)],
    "top_building_utilization": [(F15, "Baldy", 3.0), (F15, "Knox", 2.0), (S16, "Online", 1.0),
                                 (F15, "online", -3.0)],
    "top_course_enrollment": [(F15, "Calculus", 90), (F15, "Algorithms", 39), (S16, "Databases", 30),
                              (F15, "Seminar: Law", 20), (F15, "Honors Seminar", 15), (F15, "Calculus", 10),
                              (F15, "Proseminar", 7)],
    "top_department_enrollment": [(F15, "CSE", 129), (F15, "MTH", 100), (S16, "CSE", 30), (F15, "ENG", 22),
                                  (F15, "LAW", 20)],
    "top_building_enrollment": [(F15, "Knox", 129), (F15, "Baldy", 100), (S16, "Online", 30),
                                (F15, "Obrian", 20), (F15, "Online", 15), (F15, "online", 7)],
}


def _lines(spark, values, prefix):
    arrived = datetime.datetime(2015, 8, 1, 12, 0, 0)
    rows = [(i + 1, f"{prefix}-000.csv", i + 1, arrived, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, DELIVERED_LINES)


@pytest.fixture(scope="module")
def classes(spark):
    return parse_class_lines(_lines(spark, CLASS_LINES, "classes"))


@pytest.fixture(scope="module")
def exams(spark):
    return parse_exam_lines(_lines(spark, EXAM_LINES, "exams"))


def _as_dict(df):
    rows = df.collect()
    return {tuple(r[:-1]): r[-1] for r in rows}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_per_key_report(spark, classes, exams, name):
    module = er if name.endswith("_exams") else cr
    source = exams if name.endswith("_exams") else classes
    assert _as_dict(getattr(module, name)(source)) == EXPECTED[name]


@pytest.mark.parametrize("name", sorted(RANKINGS))
def test_ranking(spark, classes, name):
    ranked = [tuple(r) for r in getattr(cr, name)(classes).collect()]
    assert ranked == RANKINGS[name]


@pytest.mark.parametrize("name", sorted(RANKINGS))
def test_ranking_cut_off(spark, classes, name):
    ranked = [tuple(r) for r in getattr(cr, name)(classes, k=2).collect()]
    assert ranked == RANKINGS[name][:2]


def test_long_result_holds_every_report(spark, classes, exams):
    long = suite.all_schedule_reports(classes, exams).collect()
    by_report = {}
    for r in long:
        by_report.setdefault(r["report"], {})[(r["semester"], r["dimension"])] = r["value"]
    for name, expected in EXPECTED.items():
        want = {(k[0], k[1] if len(k) > 1 else None): float(v) for k, v in expected.items()}
        assert by_report.get(name, {}) == want, name
    for name, ranking in RANKINGS.items():
        want = {(s, d): float(v) for s, d, v in ranking}
        if name == "top_course_enrollment":
            want = {}
            for s, d, v in ranking:
                want[(s, d)] = float(v) if (s, d) not in want else want[(s, d)]
            got = sorted((r["semester"], r["dimension"], r["value"]) for r in long if r["report"] == name)
            assert got == sorted((s, d, float(v)) for s, d, v in ranking)
            continue
        assert by_report[name] == want, name
