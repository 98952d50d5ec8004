"""Renamed courses equal a comparison of all pairs; habits equal counts made by hand."""

from __future__ import annotations

import random

from slotscope.plans.habits import department_habits
from slotscope.plans.renamed_courses import renamed_courses
from slotscope.sources.schemas import CLASS_SECTIONS

SEASONS = ["Winter", "Spring", "Summer", "Fall"]


def _sections(spark, rows):
    """``rows`` hold semester, dept, location, days, time slot and course."""
    return spark.createDataFrame([(i, 12, *row, 10, 20) for i, row in enumerate(rows)], CLASS_SECTIONS)


def test_renamed_courses_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    words = ["intro", "advanced", "biology", "biologie", "geology", "lab", "labs", "ii", "iii", "seminar"]
    rows = [
        (f"{rng.choice(SEASONS)} {rng.randint(2015, 2018)}", rng.choice(["HOT", "HOT", "B"]), "A 1", "MWF", "x", " ".join(rng.choices(words, k=3)))
        for _ in range(250)
    ]
    spans = {}
    for semester, dept, *_, title in rows:
        season, year = semester.split()
        spans.setdefault((dept, title), []).append(int(year) * 4 + SEASONS.index(season))

    def runs(title):
        return {f" {title} "[i : i + 3] for i in range(len(title))}

    def numbers(title):
        return [w for w in title.split() if w in ("ii", "iii")]

    want = {
        (dept, old, new)
        for (dept, old), old_terms in spans.items()
        for (other, new), new_terms in spans.items()
        if dept == other and numbers(old) == numbers(new) and 1 <= min(new_terms) - max(old_terms) <= 4
        and 10 * len(runs(old) & runs(new)) >= 7 * len(runs(old) | runs(new))
    }
    got = [(r["dept"], r["old_title"], r["new_title"]) for r in renamed_courses(_sections(spark, rows)).collect()]
    assert len(want) > 5 and sorted(got) == sorted(want)


def test_signs_and_missing_values_rename_nothing(spark):
    rows = [("Fall 2018", "A", None, None, None, "Cell Biology"), ("Spring 2019", " A ", None, None, None, '"Cell  biology'), ("Fall 2019", "A", None, None, None, "")]
    rows += [("Fall 2019", None, None, None, None, "Cell Biologie"), (None, "A", None, None, None, "Cell Biologies"), ("2019", "A", None, None, None, None)]
    assert renamed_courses(_sections(spark, rows)).count() == 0
    assert renamed_courses(_sections(spark, rows).limit(0)).count() == 0


def test_habits_leave_open_what_changes(spark):
    rows = [(f"Fall {2010 + i}", "A", f"Hall {i}", "MWF", f"{i}:00", "x") for i in range(5)] * 2
    rows += [(f"Spring {2010 + i}", "A", f"B{i} 1", "TR", f"{i}:30", "x") for i in range(5)]
    rows += [("Fall 2010", "B", "Hall 1", "MWF", "9:00", "x")] * 50 + [("no term", "A", "Hall 1", "MWF", "1:00", "x"), ("Fall 2010", None, "Hall 1", "TR", "1:00", "x")]
    got = [tuple(r) for r in department_habits(_sections(spark, rows)).collect()]
    assert got == [("A", "Hall", "MWF", None, 5, 10, 0.5)]
    assert department_habits(_sections(spark, rows).limit(0)).count() == 0
