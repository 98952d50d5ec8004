"""Academic terms: reading ``Season YYYY`` labels and their calendar order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotscope.functions.text import strip_control

# Season names in calendar order within a year.
SEASONS = ["Winter", "Spring", "Summer", "Fall"]


def term_number(semester: Column) -> Column:
    """A number that orders terms by calendar; null when the trimmed label is
    not ``Season YYYY``."""
    label = strip_control(semester)
    pattern = r"^(" + "|".join(SEASONS) + r") ([0-9]{4})\z"
    year = F.nullif(F.regexp_extract(label, pattern, 2), F.lit("")).cast("int")
    place = F.array_position(F.array(*[F.lit(s) for s in SEASONS]), F.regexp_extract(label, pattern, 1))
    return (year * len(SEASONS) + place - 1).cast("int")


def term_year(number: Column) -> Column:
    return F.floor(number / len(SEASONS)).cast("int")


def term_season(number: Column) -> Column:
    return F.get(F.array(*[F.lit(s) for s in SEASONS]), F.pmod(number, F.lit(len(SEASONS))))
