"""Overviews that combine class and exam reports by their keys.

The class side of each overview is read off the shared measures aggregate
(one pass over the class rows), the exam side off one exam aggregate, and the
two are joined with a full outer join on the report key.  Both inputs are
already aggregated, so the join moves one row per key; adaptive execution
turns it into a broadcast join when its measured size is small enough.
Class keys are untrimmed and exam keys trimmed; they match only when equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotscope.plans import exam_reports as er
from slotscope.plans.report_suite import class_measures


def _grain(measures: DataFrame, grain: str, name: str) -> DataFrame:
    rows = measures.where(F.col("grain") == grain)
    if grain == "semester":
        return rows.drop("grain", "dimension")
    return rows.withColumnRenamed("dimension", name).drop("grain")


def semester_overview(classes: DataFrame, exams: DataFrame) -> DataFrame:
    """One row per semester: scheduled sections, enrollment, online and
    seminar sections, and valid exams; 0 where a source has no row."""
    m = _grain(class_measures(classes, ("semester",)), "semester", "semester")
    exam_counts = er.semester_exams(exams)
    joined = m.join(exam_counts, on="semester", how="full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "semester",
        F.coalesce(F.col("n_all"), zero).alias("n_sections"),
        F.coalesce(F.col("sum_nonneg"), zero).alias("enrollment"),
        F.coalesce(F.col("n_online"), zero).alias("n_online"),
        F.coalesce(F.col("n_seminar"), zero).alias("n_seminar"),
        F.coalesce(F.col("n_exams"), zero).alias("n_exams"),
    )


def department_overview(classes: DataFrame, exams: DataFrame) -> DataFrame:
    """One row per semester and department: sections and enrollment with
    enrollment >= 0, summed utilization (null when absent) and exams set."""
    m = _grain(class_measures(classes, ("dept",)), "dept", "dept").where(F.col("n_nonneg") > 0)
    joined = m.join(er.department_exams(exams), on=["semester", "dept"], how="full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "semester",
        "dept",
        F.coalesce(F.col("n_nonneg"), zero).alias("n_sections"),
        F.coalesce(F.col("sum_nonneg"), zero).alias("enrollment"),
        F.when(F.col("n_util") > 0, F.col("sum_util")).alias("utilization"),
        F.coalesce(F.col("n_exams"), zero).alias("n_exams"),
    )


def building_overview(classes: DataFrame, exams: DataFrame) -> DataFrame:
    """One row per semester and building: sections held, students served
    (negative enrollments included; null when absent) and exams hosted."""
    m = _grain(class_measures(classes, ("building",)), "building", "building")
    joined = m.join(er.building_exams(exams), on=["semester", "building"], how="full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "semester",
        "building",
        F.coalesce(F.col("n_all"), zero).alias("n_sections"),
        F.when(F.col("n_known") > 0, F.col("sum_known")).alias("enrollment"),
        F.coalesce(F.col("n_exams"), zero).alias("n_exams"),
    )


def departments_without_exams(classes: DataFrame, exams: DataFrame) -> DataFrame:
    """Departments with valid sections in a semester that has exams but that
    set no valid exam in it: a semi join on the semester and an anti join on
    the department."""
    sections = _grain(class_measures(classes, ("dept",)), "dept", "dept").where(F.col("n_nonneg") > 0)
    with_exams = er.semester_exams(exams).select("semester")
    set_exams = er.department_exams(exams).select("semester", "dept")
    kept = sections.join(with_exams, on="semester", how="left_semi").join(
        set_exams, on=["semester", "dept"], how="left_anti"
    )
    return kept.select("semester", "dept", F.col("n_nonneg").alias("n_sections"))
