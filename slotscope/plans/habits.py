"""Habits of departments: places and times that they come back to term after term."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotscope.functions.terms import term_number
from slotscope.functions.text import building_of, strip_control
from slotscope.operators.filters import scheduled

PARTS = ["building", "days", "time_slot"]


def department_habits(sections: DataFrame, percent: int = 10, min_terms: int = 4) -> DataFrame:
    """``dept, building, days, time_slot, n_terms, n_sections, term_share``.

    A habit is a building, a day code and a time slot, or two of these with the
    third left open (null).  It is kept when the department used it in
    ``min_terms`` terms or more and in at least ``percent`` of all terms in
    which it taught.  Only scheduled sections with a department and a readable
    term count.

    Sections are first added up per department, term, place and time, so what
    follows grows with the different places and times and not with the sections.
    """
    taught = (
        scheduled(sections)
        .select(
            strip_control(F.col("dept")).alias("dept"),
            term_number(F.col("semester")).alias("term"),
            building_of(strip_control(F.col("location"))).alias("building"),
            strip_control(F.col("days")).alias("days"),
            strip_control(F.col("time_slot")).alias("time_slot"),
        )
        .where("dept <> '' AND term IS NOT NULL")
    )
    used = taught.groupBy("dept", "term", *PARTS).agg(F.count(F.lit(1)).alias("n"))
    choices = [chosen for size in (2, 3) for chosen in combinations(PARTS, size)]
    habits = F.array(*[F.struct(*[F.when(F.lit(part in chosen), F.col(part)).alias(part) for part in PARTS]) for chosen in choices])
    per_term = used.select("dept", "term", "n", F.inline(habits)).groupBy("dept", "term", *PARTS).agg(F.sum("n").alias("n"))
    kept = per_term.groupBy("dept", *PARTS).agg(F.count(F.lit(1)).alias("n_terms"), F.sum("n").alias("n_sections"))
    terms = taught.groupBy("dept").agg(F.count_distinct("term").alias("all_terms"))
    return (
        kept.where(F.col("n_terms") >= min_terms)
        .join(terms, "dept")
        .where(F.col("n_terms") * 100 >= F.col("all_terms") * percent)
        .select("dept", *PARTS, "n_terms", "n_sections", (F.col("n_terms") / F.col("all_terms")).alias("term_share"))
    )
