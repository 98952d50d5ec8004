"""Exam timetables without clashes of rooms or departments, in few slots.

An exam links a room with a department, and a slot holds at most one exam of
each.  If no room or department of a semester has more than m exams, m slots
are enough: when a room and a department have no free slot in common, two slots
are exchanged along the chain of exams that stand in the way.

A semester is timetabled as a whole while m is small.  Otherwise its exams are
dealt at random into parts with some thousands of exams per room or department,
and every part has its own range of slots.  Chance makes those ranges a few per cent longer in
all.  A part has as many exams as a campus has rooms or departments, times a
fixed number, however many exams there are.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotscope.operators.filters import is_valid_exam
from slotscope.plans.rooms import in_room
from slotscope.session import materialize

PART_EXAMS = 4096  # of the busiest room or department in a part, about
TIMETABLE = "row_id long, semester string, dept string, location string, slot int"


class SlotPlan:
    """Gives exams slots so that none of their rooms and departments clash.

    An exam is a sequence of one room, one department, or both.
    """

    def __init__(self, n_slots: int) -> None:
        self.all_free = (1 << n_slots) - 1
        self.free: dict[Hashable, int] = {}  # a bit per free slot
        self.exam_at: dict[tuple[Hashable, int], int] = {}
        self.exams: list[tuple[Hashable, ...]] = []
        self.slots: list[int] = []

    def _free(self, place: Hashable) -> int:
        return self.free.get(place, self.all_free)

    def _put(self, exam: int, slot: int) -> None:
        self.slots[exam] = slot
        for place in self.exams[exam]:
            self.exam_at[place, slot] = exam
            self.free[place] = self._free(place) & ~(1 << slot)

    def _take(self, exam: int) -> None:
        slot = self.slots[exam]
        for place in self.exams[exam]:
            del self.exam_at[place, slot]
            self.free[place] |= 1 << slot

    def _exchange(self, place: Hashable, slot: int, other: int) -> None:
        """Free ``slot`` at a place whose ``other`` slot is free."""
        chain, wanted = [], slot
        while (place, wanted) in self.exam_at:
            exam = self.exam_at[place, wanted]
            chain.append(exam)
            ends = [end for end in self.exams[exam] if end != place]
            if not ends:
                break
            place, wanted = ends[0], slot + other - wanted
        for exam in chain:
            self._take(exam)
        for exam in chain:
            self._put(exam, slot + other - self.slots[exam])

    def add(self, places: Iterable[Hashable]) -> None:
        exam = len(self.exams)
        self.exams.append(tuple(places))
        self.slots.append(-1)
        own = [self._free(place) for place in self.exams[exam]]
        common = own[0] & own[-1]
        if not common:
            first, last = (_lowest(free) for free in own)
            self._exchange(self.exams[exam][-1], first, last)
            common = 1 << first
        self._put(exam, _lowest(common))


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _timetable(exams: pa.Table) -> pa.Table:
    plan = SlotPlan(exams.column("n_slots")[0].as_py())
    for room, dept in zip(exams.column("room").to_pylist(), exams.column("dept").to_pylist()):
        plan.add([(kind, name) for kind, name in (("room", room), ("dept", dept)) if name is not None])
    start = exams.column("slots_before")[0].as_py()
    slots = pa.array([start + slot + 1 for slot in plan.slots], pa.int32())
    return exams.select(["row_id", "semester", "dept", "location"]).append_column("slot", slots)


def _most_exams(exams: DataFrame, *group: str) -> DataFrame:
    """Per group, the exams of its busiest room or department, as ``most``."""
    places = F.explode(F.array(F.struct(F.lit("room"), "room"), F.struct(F.lit("dept"), F.col("dept").alias("room"))))
    counts = exams.select(*group, places.alias("place")).where("place.room is not null").groupBy(*group, "place")
    return counts.agg(F.count(F.lit(1)).alias("n")).groupBy(*group).agg(F.max("n").cast("int").alias("most"))


def exam_slots(sittings: DataFrame, part_exams: int = PART_EXAMS) -> DataFrame:
    """Every valid exam of a known semester with its slot, counted from 1.

    No two exams of a slot have the same room or department.  Locations that
    are no room, and missing departments, restrict nothing.  Repeated records
    are exams of their own.  With the usual ``part_exams`` a semester has at most
    a tenth more slots than its busiest room or department has exams.
    """
    columns = ["row_id", "semester", "dept", "location"]
    room = F.when(in_room(), F.col("location"))
    valid = sittings.where(is_valid_exam() & F.col("semester").isNotNull()).select(*columns, room.alias("room"))
    exams = materialize(valid, "valid-exams")
    bound = exams.where("room is not null or dept is not null")
    parts = _most_exams(bound, "semester").select(
        "semester", F.greatest(F.floor(F.col("most") / part_exams), F.lit(1)).alias("n_parts")
    )
    dealt = bound.join(parts, "semester").withColumn("part", F.pmod(F.xxhash64("row_id"), F.col("n_parts")))
    before = Window.partitionBy("semester").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = _most_exams(dealt, "semester", "part").select(
        "semester",
        "part",
        F.col("most").alias("n_slots"),
        F.coalesce(F.sum("most").over(before), F.lit(0)).cast("int").alias("slots_before"),
    )
    placed = dealt.join(ranges, ["semester", "part"]).groupBy("semester", "part").applyInArrow(_timetable, TIMETABLE)
    unbound = exams.where("room is null and dept is null").select(*columns, F.lit(1).alias("slot"))
    return placed.unionByName(unbound)
