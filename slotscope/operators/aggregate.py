"""Grouped aggregates used by the reports.

All are single ``groupBy``s whose buffers are fixed-width numbers, so Spark
plans them as partial + final ``HashAggregate`` around one exchange: the map
side collapses each partition to one row per key before anything is shuffled.
That also absorbs hot keys (one department holding a large share of the rows
costs a few partial rows, not a skewed reducer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Rows per key, duplicates included."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Sum of an integer column per key, as a 64-bit integer."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(name))


def sum_double_by(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Sum of a double column per key (e.g. summed truncated utilizations)."""
    return df.groupBy(*keys).agg(F.sum(F.col(value)).alias(name))


def first_by(
    df: DataFrame, keys: list[str], value: str, name: str, order: str = "line_id"
) -> DataFrame:
    """The value of each group's first row (smallest ``order``); the rest are
    ignored.  ``min_by`` on a numeric order keeps the aggregate hash-based."""
    return df.groupBy(*keys).agg(F.min_by(F.col(value), F.col(order)).alias(name))
