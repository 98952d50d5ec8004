"""How document filters interact when they are applied in every possible order.

A document's failure mask has one bit per filter.  One pass over the texts
counts the documents of each part and mask, and all the rest follows from those
counts.  Each part's counts form a decision diagram: one level per filter, a
branch for documents that pass it and one for those that fail, and every node
weighted with the documents below it.  The path on which all filters pass
tells what each step of an order keeps and removes.  Exchanging two
neighbouring levels only rebuilds the nodes above them, and such exchanges lead
through all orders of the filters.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ["n", "good", "toxic"]
STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


class Node(NamedTuple):
    """Documents counted below a point of the diagram; a leaf has no branches."""

    counts: tuple[int, ...]
    passed: Node | None = None
    failed: Node | None = None


def _joined(passed: Node, failed: Node) -> Node:
    return Node(tuple(a + b for a, b in zip(passed.counts, failed.counts)), passed, failed)


def diagram(by_mask: Mapping[int, tuple[int, ...]], n_filters: int) -> Node:
    """The diagram in which level k tests bit k of the masks."""

    def below(level: int, mask: int) -> Node:
        if level == n_filters:
            return Node(by_mask.get(mask, (0,) * len(COUNTS)))
        return _joined(below(level + 1, mask), below(level + 1, mask | 1 << level))

    return below(0, 0)


def exchanged(node: Node, level: int) -> Node:
    """The same diagram with ``level`` and the level below it exchanged."""
    if level:
        return Node(node.counts, exchanged(node.passed, level - 1), exchanged(node.failed, level - 1))
    first, second = node.passed, node.failed
    return Node(node.counts, _joined(first.passed, second.passed), _joined(first.failed, second.failed))


def neighbour_exchanges(n: int) -> Iterator[int]:
    """Places to exchange with the next one, so that n things take on all their orders once.

    The last thing walks from end to end between the exchanges of the others.
    """
    if n < 2:
        return
    leftwards = True
    others = neighbour_exchanges(n - 1)
    while True:
        yield from range(n - 2, -1, -1) if leftwards else range(n - 1)
        at = next(others, None)
        if at is None:
            return
        yield at + leftwards  # the last thing now stands first or last
        leftwards = not leftwards


def interactions(by_mask: Mapping[int, tuple[int, ...]], names: str) -> list[tuple]:
    """Rows of all orders and steps for one part; a filter is named by one letter."""
    root, order = diagram(by_mask, len(names)), list(names)
    fails = {f: sum(c[0] for m, c in by_mask.items() if m >> k & 1) for k, f in enumerate(names)}
    alone = {f: by_mask.get(1 << k, (0,))[0] for k, f in enumerate(names)}
    shapley, rows = dict.fromkeys(names, 0), []
    exchanges = neighbour_exchanges(len(names))
    while True:
        node = root
        for step, own in enumerate(order, 1):
            removed, good, toxic = node.failed.counts
            node = node.passed
            shapley[own] += removed
            rows.append(("".join(order), step, node.counts[0], removed, fails[own] - removed, alone[own], good, toxic))
        at = next(exchanges, None)
        if at is None:
            return [(*row, shapley[row[0][row[1] - 1]]) for row in rows]
        root = exchanged(root, at)
        order[at : at + 2] = order[at + 1], order[at]


def audited(counted: DataFrame, names: str) -> DataFrame:
    """Every order and step (columns ``STEPS``) for counts of ``part, mask, n, good, toxic``.

    A part has one row per mask at most, so it is small however many documents it has.
    """
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTS)).alias("counts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, counts in zip(*(column.to_pylist() for column in batch.columns)):
                rows = interactions({c["mask"]: tuple(c[k] for k in COUNTS) for c in counts}, names)
                columns = [[part] * len(rows), *zip(*rows)]
                types = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
                fields = [field.split()[0] for field in STEPS.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=fields)

    return parts.mapInArrow(run, STEPS)


def text_failures(text: Column) -> list[Column]:
    """Four conditions on a text, true where it fails: fewer than 200 words, under
    half of its words distinct, over 2 % capital letters, a symbol that marks up
    tables or code."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    n_words = F.size(words)
    return [
        n_words < 200,
        100 * F.size(F.array_distinct(words)) < 50 * n_words,
        100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def failure_counts(
    docs: DataFrame, labels: DataFrame, failures: Sequence[Column], part: Column, text: Column, id_column: str = "doc_id"
) -> DataFrame:
    """``part, mask, n, good, toxic``: documents counted by the filters they fail.

    Bit k of the mask belongs to ``failures[k]``; a null condition is not failed.
    The highest bit is one filter more: the text is that of a smaller id.
    ``good`` and ``toxic`` count the documents that ``labels`` marks with 1 as
    ``quality`` and ``toxic``; if it marks an id differently, the 1 counts.
    Rows that repeat an id count each, but are no copies of each other.  A row
    without an id is never a copy, nor are others copies of it.

    Texts are only read where they lie: a digest stands for them in all
    shuffles.  Copies of one text are added up before they meet.
    """
    bit = lambda failed, k: F.when(failed, 1 << k).otherwise(0)
    masked = docs.select(
        F.col(f"`{id_column}`").alias("id"),
        part.alias("part"),
        sum((bit(failed, k) for k, failed in enumerate(failures)), F.lit(0)).alias("mask"),
        F.when(F.col(f"`{id_column}`").isNotNull(), F.unhex(F.sha2(text, 256))).alias("digest"),
    )
    is_one = lambda mark: F.coalesce(F.max((F.col(mark) == 1).cast("long")), F.lit(0))
    marks = labels.groupBy(F.col(f"`{id_column}`").alias("id")).agg(is_one("quality").alias("good"), is_one("toxic").alias("toxic"))
    text_key = ["digest", "part", "mask"]
    total = [F.sum(c).alias(c) for c in COUNTS]
    by_id = (
        masked.join(marks, "id", "left")
        .select("id", *text_key, F.lit(1).cast("long").alias("n"), *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS[1:]])
        .groupBy("id", *text_key)
        .agg(*total)
    )
    by_text = by_id.groupBy(*text_key).agg(*total, F.min(F.struct("id", *COUNTS)).alias("first"))
    smallest = F.min("first.id").over(Window.partitionBy("digest"))
    is_first = F.col("digest").isNull() | (F.col("first.id") == smallest)
    originals = lambda c: F.when(F.col("digest").isNull(), F.col(c)).when(F.col("is_first"), F.col(f"first.{c}")).otherwise(0)
    copy_bit = 1 << len(failures)
    split = by_text.withColumn("is_first", is_first).select(
        "part",
        F.inline(
            F.array(
                F.struct("mask", *[originals(c).alias(c) for c in COUNTS]),
                F.struct((F.col("mask") + copy_bit).alias("mask"), *[(F.col(c) - originals(c)).alias(c) for c in COUNTS]),
            )
        ),
    )
    return split.where("n > 0").groupBy("part", "mask").agg(*total)


def filter_interactions(docs: DataFrame, labels: DataFrame, text_column: str = "text", part_column: str = "source") -> DataFrame:
    """The audit of five filters, A to E, for every source of the documents.

    A to D are ``text_failures``, E fails copies of a text with a smaller id,
    wherever that one is and whether or not another filter removes it.  A null
    text counts as an empty one, a null source as ''.  An empty table has no
    parts and gives no rows.
    """
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    part = F.coalesce(F.col(f"`{part_column}`").cast("string"), F.lit(""))
    return audited(failure_counts(docs, labels, text_failures(text), part, text), "ABCDE")
