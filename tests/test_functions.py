"""Edge cases of the column functions.

All values below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from slotscope.functions.measures import truncated_utilization
from slotscope.functions.text import building_of, joined_key, strict_int, strip_control


def _values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_strict_int(spark):
    pieces = ["12", "+12", "-12", "007", " 12", "12 ", "12.0", "1e3", "", "TBA", "2147483647",
              "2147483648", "-2147483648", "-2147483649", "12\r", "١٢", None]
    got = _values(spark, [(p,) for p in pieces], "p string", strict_int(F.col("p")))
    assert got == [12, 12, -12, 7, None, None, None, None, None, None, 2147483647,
                   None, -2147483648, None, None, None, None]


def test_strip_control_removes_tabs_and_controls_only_at_the_ends(spark):
    got = _values(spark, [("\t\x00 a b\r\n",), ("   ",), (None,)], "p string", strip_control(F.col("p")))
    assert got == ["a b", "", None]


def test_building_of(spark):
    got = _values(spark, [("Knox 20",), ("Online",), (" Online",), ("",), ("Ach_A 1 2",), (None,)],
                  "p string", building_of(F.col("p")))
    assert got == ["Knox", "Online", "", "", "Ach_A", None]


def test_truncated_utilization(spark):
    rows = [(39, 40), (90, 40), (7, -2), (-7, 2), (5, 0), (None, 3), (3, None),
            (-2147483648, -1), (2147483647, 1)]
    got = _values(spark, rows, "e int, c int", truncated_utilization(F.col("e"), F.col("c")))
    assert got == [0.0, 2.0, -3.0, -3.0, None, None, None, 2147483648.0, 2147483647.0]


def test_joined_key_skips_null_parts(spark):
    got = _values(spark, [("Fall 2015", "CSE"), (None, "CSE"), ("Fall 2015", None)],
                  "s string, d string", joined_key("s", "d"))
    assert got == ["Fall 2015_CSE", "CSE", "Fall 2015"]
