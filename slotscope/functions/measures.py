"""Numeric measures of a section."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncated_utilization(enrolled: Column, capacity: Column) -> Column:
    """Enrolled over capacity, truncated toward zero, as a double.

    39 of 40 seats is 0.0 and 7 over -2 is -3.0.  The division runs in 64 bits
    so no 32-bit value can overflow it, and a zero or null capacity gives null
    instead of raising under ANSI mode.  ``div`` truncates toward zero, like
    integer division on the JVM; ``floor`` would not.
    """
    numerator = enrolled.cast("bigint")
    denominator = F.nullif(capacity.cast("bigint"), F.lit(0))
    return F.call_function("div", numerator, denominator).cast("double")
