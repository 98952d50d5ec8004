"""Top-k rankings with the "one row per distinct score" rule.

A ranking keeps the ``k`` highest distinct scores; every score yields exactly
one row, chosen by a tie-break column (greatest wins).  The plan is a
``groupBy(score)`` -- partial aggregation keeps at most one row per score per
partition before the exchange -- followed by ``orderBy(...).limit(k)``, which
Spark runs as ``TakeOrderedAndProject``: each partition keeps its own k best
and only those reach the final merge.  Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slotscope.functions.text import joined_key


def top_distinct(
    df: DataFrame,
    score: str,
    columns: list[str],
    tiebreak: Column,
    k: int = 10,
) -> DataFrame:
    """The ``k`` highest distinct ``score`` values, one row each (a null score
    is not ranked).

    Among rows sharing a score, the row with the greatest ``tiebreak`` is
    output.  Rows come in descending score; ``columns`` are carried from the
    winning row.
    """
    winner = F.max_by(F.struct(*[F.col(c) for c in columns]), tiebreak).alias("_w")
    best = df.where(F.col(score).isNotNull()).groupBy(score).agg(winner)
    return best.orderBy(F.col(score).desc()).limit(k).select(
        *[F.col("_w")[c].alias(c) for c in columns], F.col(score)
    )


def top_distinct_rows(
    rows: DataFrame,
    score: str,
    columns: list[str],
    k: int = 10,
    order: str = "line_id",
) -> DataFrame:
    """The ``k`` highest distinct scores over raw rows, each with the row of
    greatest ``order`` holding it.

    Step one is a hash aggregate with numeric buffers only -- ``max(order)``
    per score -- so no row is sorted; the ``k`` winning ids (at most ``k``
    numbers) go to the driver, and the winners' columns are fetched with a
    literal ``IN`` filter that Parquet pushes down to skip row groups.
    """
    best = (
        rows.where(F.col(score).isNotNull())
        .groupBy(score)
        .agg(F.max(order).alias("_winner"))
        .orderBy(F.col(score).desc())
        .limit(k)
    )
    winners = best.collect()
    return (
        rows.where(F.col(order).isin([w["_winner"] for w in winners]) & F.col(score).isin([w[score] for w in winners]))
        .select(*columns, score)
        .orderBy(F.col(score).desc())
        .limit(k)
    )


def top_groups(report: DataFrame, keys: list[str], score: str, k: int = 10) -> DataFrame:
    """Rank aggregated report rows across all groups.

    Ties on the score go to the greatest joined key ``key1_key2`` in byte
    order, which is the order a sorted key stream delivers them in.
    """
    return top_distinct(report, score, keys, joined_key(*keys), k)


def rank_within(
    df: DataFrame, partition: list[str], score: str, name: str = "rank"
) -> DataFrame:
    """Competition rank inside each partition: 1 + number of strictly greater
    scores, so equal scores share a rank."""
    w = Window.partitionBy(*partition).orderBy(F.col(score).desc())
    return df.withColumn(name, F.rank().over(w).cast("int"))
