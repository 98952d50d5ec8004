"""Column expressions for the text rules of delivered timetable lines.

Every helper returns a JVM-side ``Column`` so callers stay inside whole-stage
codegen; none of them needs Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by a "trim": every code point from U+0000 to U+0020.
# Spark's own trim() only removes spaces, so tabs and control characters
# would survive it.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# A whole piece that is an optional sign followed by digits.  ``\z`` anchors
# at the very end, so a trailing carriage return does not sneak through.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def strip_control(col: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.btrim(col, F.lit(TRIM_CHARS))


def strict_int(col: Column) -> Column:
    """Read a piece as a 32-bit integer only when it is exactly ``[+-]digits``.

    ``' 12'``, ``'12.0'``, ``'TBA'`` and ``''`` give null; so does a value
    that does not fit in 32 bits.  ``try_cast`` never raises, and the regex
    guard rejects the padding that a plain cast would accept.
    """
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("int"))


def building_of(location: Column) -> Column:
    """Location up to its first space: the whole value without one, ``''``
    when it starts with a space, null when the location is null."""
    return F.substring_index(location, " ", 1)


def joined_key(*cols: Column | str) -> Column:
    """The ``semester_dimension`` key of saved reports, joined with ``_``."""
    return F.concat_ws("_", *cols)
