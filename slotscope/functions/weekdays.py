"""Day-code expansion: turn a timetable day code into its weekly meetings.

A day code is either a string of day letters (``MWF``; each letter is one
meeting, repeats count again, other characters are skipped) or a range with a
hyphen (``M-F``; from the first to the third character inclusive).  The whole
expansion is one SQL expression, so a report needs a single scan and an
``explode`` rather than a Python UDF or a union of two branches.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotscope.functions.text import strip_control

# Day letters in week order: Monday to Sunday (R is Thursday, S Saturday,
# U Sunday).
DAY_ORDER = "MTWRFSU"

# Day letter to weekday name.
WEEKDAY_NAMES = {
    "M": "Monday",
    "T": "Tuesday",
    "W": "Wednesday",
    "R": "Thursday",
    "F": "Friday",
    "S": "Saturday",
    "U": "Sunday",
}


def _position(letter: Column) -> Column:
    """1-based place of a letter in the week, 0 when it is not a day letter."""
    return F.instr(F.lit(DAY_ORDER), letter)


def meeting_letters(days: Column) -> Column:
    """The day letters a code stands for, as one string in meeting order.

    Codes with a hyphen become the slice of ``MTWRFSU`` between their first and
    third characters; a short, unknown or backwards range gives ``''``.
    """
    d = strip_control(days)
    first = F.substring(d, 1, 1)
    last = F.substring(d, 3, 1)
    start = _position(first)
    end = _position(last)
    valid_range = (F.length(d) >= 3) & (start >= 1) & (end >= start)
    return (
        F.when(F.instr(d, "-") == 0, d)
        .when(valid_range, F.substring(F.lit(DAY_ORDER), start, end - start + 1))
        .otherwise(F.lit(""))
    )


def meeting_codes(days: Column) -> Column:
    """Array of day letters, one element per weekly meeting (repeats kept)."""
    return F.regexp_extract_all(meeting_letters(days), F.lit(f"[{DAY_ORDER}]"), 0)


def weekday_name(code: Column) -> Column:
    """Weekday name of a day letter, via a literal map folded at plan time."""
    pairs = []
    for letter, name in WEEKDAY_NAMES.items():
        pairs += [F.lit(letter), F.lit(name)]
    return F.element_at(F.create_map(*pairs), code)


def weekday_mask(days: Column) -> Column:
    """The distinct weekdays of a day code as a seven-bit number (Monday is the
    lowest bit), so two codes share a weekday when ``mask_a & mask_b`` is not 0."""
    letters = meeting_letters(days)
    bits = [F.when(F.instr(letters, day) > 0, 1 << place).otherwise(0) for place, day in enumerate(DAY_ORDER)]
    return F.when(letters.isNotNull(), reduce(add, bits))
