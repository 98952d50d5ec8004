"""Merging deliveries into the schedule store is idempotent and order-free."""

from __future__ import annotations

import datetime

from slotscope.plans.deliveries import current_schedule
from slotscope.plans.schedule_store import merge_deliveries, read_store
from slotscope.sources.schemas import DELIVERED_LINES

EARLY = datetime.datetime(2020, 1, 1)
LATE = datetime.datetime(2020, 3, 1)


def _delivery(spark, first_id, source_file, received_at, values):
    rows = [(first_id + i, source_file, i + 1, received_at, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, DELIVERED_LINES)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_any_order_and_twice(spark, tmp_path):
    # Made-up deliveries: file a is re-sent with changed content.
    a_old = _delivery(spark, 1, "a.csv", EARLY, ["1,x,x,Fall 2020,CSE,Knox 1,MW,Before 8:00AM,Old,5,10"] * 2)
    b = _delivery(spark, 10, "b.csv", EARLY, ["1,x,x,Fall 2020,MTH,Baldy 2,TR,Before 8:00AM,Calc,7,9"])
    a_new = _delivery(spark, 20, "a.csv", LATE, ["1,x,x,Fall 2020,CSE,Knox 1,MW,Before 8:00AM,New,6,10"])
    everything = a_old.unionByName(b).unionByName(a_new)
    expected = _rows(current_schedule(everything))

    forward = str(tmp_path / "forward")
    for d in [a_old, b, a_new]:
        merge_deliveries(spark, forward, d, buckets=4)
    backward = str(tmp_path / "backward")
    for d in [a_new, b, a_old, a_new, b]:
        merge_deliveries(spark, backward, d, buckets=4)

    assert _rows(merge_deliveries(spark, forward, b, buckets=4)) == expected
    assert _rows(merge_deliveries(spark, backward, a_old, buckets=4)) == expected
    courses = sorted(r["course"] for r in current_schedule(everything).collect())
    assert courses == ["Calc", "New"]


def test_repeats_inside_a_delivery_stay(spark, tmp_path):
    line = "1,x,x,Fall 2020,CSE,Knox 1,MW,Before 8:00AM,Twice,5,10"
    d = _delivery(spark, 1, "c.csv", EARLY, [line, line])
    store = str(tmp_path / "store")
    assert len(merge_deliveries(spark, store, d, buckets=2).collect()) == 2


def test_a_stopped_merge_changes_nothing(spark, tmp_path):
    # Made-up deliveries of two files that share the store's only bucket.
    a = _delivery(spark, 1, "a.csv", EARLY, ["1,x,x,Fall 2020,CSE,Knot 1,MW,Before 8:00AM,Logic,5,10"])
    b = _delivery(spark, 9, "b.csv", EARLY, ["1,x,x,Fall 2020,MTH,Knot 2,TR,Before 8:00AM,Calc,7,9"])
    store = str(tmp_path / "store")
    before = _rows(merge_deliveries(spark, store, a, buckets=1))
    merge_deliveries(spark, store, b)
    # As left by a merge that ended before its last step.
    (tmp_path / "store" / "buckets=1" / "version=000000000002" / "_SUCCESS").unlink()
    assert _rows(read_store(spark, store)) == before
    assert _rows(merge_deliveries(spark, store, b)) == _rows(current_schedule(a.unionByName(b)))


def test_the_bucket_count_of_the_store_is_kept(spark, tmp_path):
    old = _delivery(spark, 1, "a.csv", EARLY, ["1,x,x,Fall 2020,CSE,Knot 1,MW,Before 8:00AM,Old,5,10"])
    new = _delivery(spark, 9, "a.csv", LATE, ["1,x,x,Fall 2020,CSE,Knot 1,MW,Before 8:00AM,New,5,10"])
    store = str(tmp_path / "store")
    merge_deliveries(spark, store, old, buckets=8)
    assert [r["course"] for r in merge_deliveries(spark, store, new, buckets=3).collect()] == ["New"]
