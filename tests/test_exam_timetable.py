"""Exam timetables: no room or department twice in a slot, and few slots."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotscope import jobs
from slotscope.plans.exam_timetable import SlotPlan, exam_slots
from slotscope.sources.schemas import EXAM_SITTINGS


def _checked(rows, slack):
    """Assert that the timetable is one, and that each semester has few slots."""
    seen, busy, last = Counter(), defaultdict(Counter), Counter()
    for r in rows:
        places = [("dept", r["dept"])] if r["dept"] is not None else []
        if " " in (r["location"] or "")[1:] and r["location"].index(" ") > 0:
            places.append(("room", r["location"]))
        for place in places:
            seen[r["semester"], r["slot"], place] += 1
            busy[r["semester"]][place] += 1
        assert r["slot"] >= 1
        last[r["semester"]] = max(last[r["semester"]], r["slot"])
    assert max(seen.values(), default=0) <= 1
    for semester, slots in last.items():
        most = max(busy[semester].values(), default=1)
        assert slots <= most + int(most * slack)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_timetables_of_all_valid_exams(spark, data_root, folder):
    rows = jobs.exam_slots(spark, f"{data_root}/{folder}").collect()
    valid = spark.read.parquet(f"{data_root}/{folder}/exam_sittings.parquet").where(
        "enrolled >= 0 and n_fields <= 14 and semester is not null"
    )
    columns = ["row_id", "semester", "dept", "location"]
    assert sorted((tuple(r[c] for c in columns) for r in rows), key=str) == sorted((tuple(r[c] for c in columns) for r in valid.collect()), key=str)
    _checked(rows, slack=0)


def test_semesters_dealt_into_parts_have_no_clash(spark):
    rows = [(i, 14, "Fall 2020", "GEN" if i % 3 == 0 else f"d{i % 7}", f"Hall {i * i % 11}", 5) for i in range(3000)]
    rows += [(5000 + i, 14, "Fall 2020", None, "Online", 5) for i in range(50)] + [(6000, 13, None, "GEN", "Hall 1", 5)]
    got = exam_slots(spark.createDataFrame(rows, EXAM_SITTINGS), part_exams=100)
    found = got.collect()
    assert len(found) == 3050 and max(r["slot"] for r in found) >= 1000
    _checked(found, slack=0.5)
    assert exam_slots(spark.createDataFrame([], EXAM_SITTINGS)).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=1, max_size=60))
def test_as_many_slots_are_enough_as_the_busiest_place_has_exams(exams):
    places = [[("room", r)] * (r > 0) + [("dept", d)] * (d > 0 or r == 0) for r, d in exams]
    plan = SlotPlan(max(Counter(p for own in places for p in own).values()))
    for own in places:
        plan.add(own)
    assert min(plan.slots) >= 0
    assert len({(p, s) for own, s in zip(places, plan.slots) for p in own}) == sum(map(len, places))
