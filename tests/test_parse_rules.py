"""Parsing and day-code expansion agree with plain-Python statements of the
same rules on generated lines, dirty values included."""

from __future__ import annotations

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotscope.operators.derive import explode_weekdays
from slotscope.sources.ingest import parse_class_lines, parse_exam_lines
from slotscope.sources.schemas import DELIVERED_LINES

CONTROL = "".join(chr(c) for c in range(0x21))
INT32 = range(-(2**31), 2**31)

# Field pieces, made up for the test; many are deliberately malformed.
PIECES = st.sampled_from(
    ["12", "+12", "-1", " 12", "12 ", "12.0", "TBA", "", "0", "007", "2147483647", "2147483648",
     "-2147483648", "99999999999", "Online", " Online", "Knox 20", "M-F", "F-M", "ARR", "mw",
     "Fall 2015", " GEN", "Seminar: Law", "Ünïcødé", "a\tb", "x;y", '"q"', "\r", "١٢"]
)
LINES = st.lists(PIECES, min_size=0, max_size=16).map(",".join).flatmap(
    lambda body: st.integers(0, 3).map(lambda k: body + "," * k)
)


def _strict_int(piece):
    if piece is None or not re.fullmatch(r"[+-]?[0-9]+", piece, flags=re.ASCII):
        return None
    value = int(piece)
    return value if value in INT32 else None


def _pieces(value):
    parts = re.sub(r",+\Z", "", value).split(",")
    return parts, len(parts)


def python_class_row(value):
    f, n = _pieces(value)

    def get(i):
        return f[i] if 0 <= i < n else None

    return (n, get(3), get(4), get(5), get(6), get(7), get(8),
            _strict_int(get(max(n - 2, 9))), _strict_int(get(max(n - 1, 10))))


def python_exam_row(value):
    f, n = _pieces(value)

    def get(i):
        return f[i].strip(CONTROL) if 0 <= i < n and f[i] is not None else None

    return (n, get(3), get(4), f[5] if n > 5 else None, _strict_int(get(12)))


def python_meetings(days):
    names = dict(zip("MTWRFSU", ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]))
    d = days.strip(CONTROL)
    if "-" not in d:
        return [names[c] for c in d if c in names]
    if len(d) < 3:
        return []
    a, b = "MTWRFSU".find(d[0]), "MTWRFSU".find(d[2])
    if a < 0 or b < a:
        return []
    return [names[c] for c in "MTWRFSU"[a:b + 1]]


def _frame(spark, values):
    when = datetime.datetime(2020, 1, 1)
    return spark.createDataFrame([(i, "f.csv", i, when, v) for i, v in enumerate(values)], DELIVERED_LINES)


@settings(max_examples=6, deadline=None)
@given(st.lists(LINES, min_size=1, max_size=60))
def test_class_lines_parse_by_the_rules(spark, values):
    cols = ["n_fields", "semester", "dept", "location", "days", "time_slot", "course", "enrolled", "capacity"]
    rows = parse_class_lines(_frame(spark, values)).orderBy("line_id").select(*cols).collect()
    assert [tuple(r) for r in rows] == [python_class_row(v) for v in values]


@settings(max_examples=6, deadline=None)
@given(st.lists(LINES, min_size=1, max_size=60))
def test_exam_lines_parse_by_the_rules(spark, values):
    cols = ["n_fields", "semester", "dept", "location", "enrolled"]
    rows = parse_exam_lines(_frame(spark, values)).orderBy("line_id").select(*cols).collect()
    assert [tuple(r) for r in rows] == [python_exam_row(v) for v in values]


DAY_CODES = st.text(alphabet="MTWRFSUA-mtx \t", max_size=7)


@settings(max_examples=6, deadline=None)
@given(st.lists(DAY_CODES, min_size=1, max_size=60))
def test_day_codes_expand_by_the_rules(spark, codes):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "row_id long, days string")
    got = {}
    for r in explode_weekdays(df, with_number=True).orderBy("row_id", "meeting_no").collect():
        got.setdefault(r["row_id"], []).append(r["weekday"])
    want = {i: python_meetings(c) for i, c in enumerate(codes) if python_meetings(c)}
    assert got == want
    numbers = explode_weekdays(df, with_number=True).groupBy("row_id").agg(
        F.max("meeting_no").alias("m"), F.count(F.lit(1)).alias("n")
    ).where(F.col("m") != F.col("n"))
    assert numbers.count() == 0
