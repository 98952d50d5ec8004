"""Approximate queries stay within their stated error of the exact answer."""

from __future__ import annotations

import math

import pytest

from slotscope import jobs
from tests.oracle import duckdb_frame

SCHEDULED = """
SELECT * FROM class_sections
WHERE location IS NOT NULL AND days IS NOT NULL AND time_slot IS NOT NULL
  AND lower(location) NOT IN ('', 'unknown') AND lower(days) NOT IN ('', 'unkwn')
  AND lower(time_slot) NOT IN ('', 'unknown')
"""


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_distinct_course_estimate(spark, folder):
    exact = duckdb_frame(folder, f"""
        SELECT semester, dept, count(*) AS n, count(DISTINCT course) AS d
        FROM ({SCHEDULED}) WHERE enrolled >= 0 GROUP BY semester, dept""")
    want = {(r.semester, r.dept): (r.n, r.d) for r in exact.itertuples()}
    got = jobs.approx_distinct_courses_per_department(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        n, d = want[(r["semester"], r["dept"])]
        assert r["n_sections"] == n
        assert abs(r["n_courses_est"] - d) <= 0.1 * d
        assert r["n_courses_est"] <= n


def test_utilization_quantiles(spark, folder):
    exact = duckdb_frame(folder, f"""
        SELECT semester, split_part(location, ' ', 1) AS building,
               list_sort(list(CAST(CAST(enrolled AS BIGINT) // CAST(capacity AS BIGINT) AS DOUBLE))) AS vals
        FROM ({SCHEDULED}) WHERE enrolled >= 0 AND capacity <> 0 GROUP BY ALL""")
    want = {(r.semester, r.building): list(r.vals) for r in exact.itertuples()}
    got = jobs.utilization_quantiles_by_building(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        vals = want[(r["semester"], r["building"])]
        n = len(vals)
        assert r["n"] == n
        slack = max(1, 0.01 * n)
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == est]
            assert positions and min(abs(p - target) for p in positions) <= slack
        assert r["p50"] <= r["p90"]


def test_frequent_course_titles(spark, folder):
    exact = duckdb_frame(folder, f"""
        SELECT course, count(*) AS c, (SELECT count(*) FROM ({SCHEDULED})) AS total
        FROM ({SCHEDULED}) WHERE course IS NOT NULL GROUP BY course""")
    total = int(exact["total"].iloc[0]) if len(exact) else 0
    counts = dict(zip(exact["course"], exact["c"]))
    got = {r["course"]: r for r in jobs.frequent_course_titles(spark, folder).collect()}
    for course, c in counts.items():
        if c >= 0.001 * total:
            assert course in got
        if c < 0.0009 * total:
            assert course not in got
    for course, r in got.items():
        assert abs(r["n_sections_est"] - counts[course]) <= 0.0001 * total
        assert r["share"] == pytest.approx(r["n_sections_est"] / total)


def _sections(spark, rows):
    from slotscope.sources.schemas import CLASS_SECTIONS

    return spark.createDataFrame(
        [(i, 11, s, d, loc, "MW", "Before 8:00AM", c, e, cap) for i, (s, d, loc, c, e, cap) in enumerate(rows)],
        CLASS_SECTIONS,
    )


def test_built_rows_distinct_titles(spark):
    from slotscope.plans.typed_sections import approx_distinct_courses_per_department

    # Made-up sections: titles differing only by case or a trailing space are
    # different courses; a null title is not counted; a repeat counts once.
    titles = ["Ethics", "Ethics ", "ethics", None, "Ethics", "Логика"]
    rows = [("Fall 2020", "GEN", "Knox 1", t, 10, 20) for t in titles]
    rows += [("Fall 2020", "LAW", "Knox 1", f"Course {i}", 5, 9) for i in range(300)]
    got = {r["dept"]: r for r in approx_distinct_courses_per_department(_sections(spark, rows)).collect()}
    assert got["GEN"]["n_sections"] == 6 and got["GEN"]["n_courses_est"] == 4
    assert got["LAW"]["n_sections"] == 300 and abs(got["LAW"]["n_courses_est"] - 300) <= 30


def test_built_rows_quantiles(spark):
    from slotscope.plans.typed_sections import utilization_quantiles_by_building

    # Made-up sections: one building with a single section, one with two, one
    # with many ties.
    rows = [("Fall 2020", "D", "Solo 1", "C", 30, 10)]
    rows += [("Fall 2020", "D", "Pair 1", "C", 0, 10), ("Fall 2020", "D", "Pair 2", "C", 20, 10)]
    rows += [("Fall 2020", "D", "Tied 1", "C", 10, 10)] * 50 + [("Fall 2020", "D", "Tied 1", "C", 50, 10)] * 5
    got = {r["building"]: r for r in utilization_quantiles_by_building(_sections(spark, rows)).collect()}
    assert (got["Solo"]["n"], got["Solo"]["p50"], got["Solo"]["p90"]) == (1, 3.0, 3.0)
    assert got["Pair"]["n"] == 2 and got["Pair"]["p50"] in (0.0, 2.0) and got["Pair"]["p90"] == 2.0
    assert (got["Tied"]["n"], got["Tied"]["p50"]) == (55, 1.0) and got["Tied"]["p90"] in (1.0, 5.0)


def test_built_rows_frequent_titles_threshold(spark):
    from slotscope.plans.typed_sections import frequent_course_titles

    # Made-up sections: 2000 scheduled rows, so the support threshold is 2.
    rows = [("Fall 2020", "D", "Knox 1", "Common", 1, 2)] * 1994
    rows += [("Fall 2020", "D", "Knox 1", "Pair", 1, 2)] * 2
    rows += [("Fall 2020", "D", "Knox 1", "Once", 1, 2)]
    rows += [("Fall 2020", "D", "Knox 1", None, 1, 2)] * 3
    got = {r["course"]: r for r in frequent_course_titles(_sections(spark, rows)).collect()}
    assert set(got) == {"Common", "Pair"}
    assert got["Pair"]["n_sections_est"] == 2 and got["Pair"]["share"] == pytest.approx(0.001)
