"""The three exam-schedule reports, as DataFrame -> DataFrame plans.

``exams`` carries ``n_fields``, trimmed ``semester`` and ``dept``, the
untrimmed ``location`` and the parsed ``enrolled``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from slotscope.operators import aggregate as agg
from slotscope.operators import filters as flt
from slotscope.operators.derive import with_building


def building_exams(exams: DataFrame) -> DataFrame:
    """Per semester and building, the number of valid exam listings; the
    location is not trimmed, so ``Unknown`` and ``''`` are buildings too."""
    rows = with_building(flt.valid_exams(exams))
    return agg.count_by(rows, ["semester", "building"], "n_exams")


def semester_exams(exams: DataFrame) -> DataFrame:
    """Per semester, the number of valid exam listings."""
    return agg.count_by(flt.valid_exams(exams), ["semester"], "n_exams")


def department_exams(exams: DataFrame) -> DataFrame:
    """Per semester and department, the number of valid exam listings."""
    return agg.count_by(flt.valid_exams(exams), ["semester", "dept"], "n_exams")
