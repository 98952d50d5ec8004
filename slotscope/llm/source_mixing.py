"""Interleaving sources by target weights with Pfair scheduling.

Each source's documents are dealt into blocks.  A source of weight w owes its
j-th block in the window from floor(j / w) to ceil((j + 1) / w) block slots.
Filling every slot with the released block of the earliest deadline meets all
deadlines when the weights add up to one, so at any point of the mix each
source is less than one block from its target.

The schedule follows from how many blocks each source has placed so far.  The
driver runs through it once and keeps those numbers for every ``SEGMENT`` slots
only; tasks repeat the segments and write the slot of every block.  However many
documents there are, that takes ``MOST_BLOCKS`` steps at most.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotscope.llm.ring_sharding import literal_rows
from slotscope.session import materialize

SEGMENT = 1 << 14  # slots
BLOCK_DOCS = 64  # documents in a block, at least
MOST_BLOCKS = 1 << 20  # larger inputs have larger blocks, so that the driver's work is bounded
_WHOLE = 1 << 40  # weights are whole parts of this, so that slots are exact


class PfairSchedule:
    """Deals slots to sources by their shares, earliest deadline first.

    When the source whose turn it is has no block left, the others go on by
    their own shares from there.  ``slot``, ``start``, ``base`` and ``taken``
    are all its state: the next slot, the slot since which the present sources
    share, and the blocks each source had placed by then and has placed now.
    """

    def __init__(
        self,
        shares: Sequence[int],
        blocks: Sequence[int],
        slot: int = 0,
        start: int = 0,
        base: Sequence[int] = (),
        taken: Sequence[int] = (),
    ) -> None:
        self.shares, self.blocks, self.slot = shares, blocks, slot
        self.taken = list(taken) or [0] * len(shares)
        self._share_from(start, list(base) or [0] * len(shares))

    def _share_from(self, start: int, base: list[int]) -> None:
        self.start, self.base = start, base
        sources = [s for s, n in enumerate(self.blocks) if base[s] < n]
        self.whole = sum(self.shares[s] for s in sources)
        self.released: list[tuple[int, int]] = []
        self.coming = [(self._release(s), s) for s in sources]
        heapq.heapify(self.coming)

    def _release(self, source: int) -> int:
        return (self.taken[source] - self.base[source]) * self.whole // self.shares[source]

    def _deadline(self, source: int) -> int:
        return -(-(self.taken[source] - self.base[source] + 1) * self.whole // self.shares[source])

    def deal(self) -> int:
        """The source of the next slot."""
        while True:
            while self.coming and self.coming[0][0] <= self.slot - self.start:
                source = heapq.heappop(self.coming)[1]
                heapq.heappush(self.released, (self._deadline(source), source))
            source = heapq.heappop(self.released)[1]
            if self.taken[source] < self.blocks[source]:
                break
            self._share_from(self.slot, list(self.taken))
        self.taken[source] += 1
        self.slot += 1
        heapq.heappush(self.coming, (self._release(source), source))
        return source


def pfair_period(shares: Sequence[int]) -> list[int]:
    """The source of every slot of one period, earliest deadline first."""
    schedule = PfairSchedule(shares, shares)
    return [schedule.deal() for _ in range(sum(shares))]


def _segments(shares: Sequence[int], sizes: Sequence[int], block_docs: int) -> tuple[list[dict], int]:
    """The schedule's state at every segment, and the slot in which the first source runs out."""
    blocks = [-(-n // block_docs) for n in sizes]
    schedule, segments, end = PfairSchedule(shares, blocks), [], None
    for slot in range(sum(blocks)):
        if slot % SEGMENT == 0:
            state = {"slot": slot, "start": schedule.start, "base": schedule.base, "taken": list(schedule.taken)}
            segments.append(state)
        source = schedule.deal()
        if end is None and (schedule.start or schedule.taken[source] * block_docs > sizes[source]):
            end = slot
    return segments, sum(blocks) if end is None else end


def _timetable_task(names: Sequence[str | None], shares: Sequence[int], blocks: Sequence[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for state in batch.to_pylist():
                schedule = PfairSchedule(shares, blocks, **state)
                slots = range(state["slot"], min(state["slot"] + SEGMENT, sum(blocks)))
                dealt = [(source, schedule.taken[source] - 1) for source in (schedule.deal() for _ in slots)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([names[source] for source, _ in dealt], pa.string()),
                        pa.array([block for _, block in dealt], pa.int64()),
                        pa.array(slots, pa.int64()),
                    ],
                    names=["source", "block", "at"],
                )

    return run


def mixed(
    docs: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
    weights: Mapping[str | None, float] | None = None,
    smoothing: float = 0.7,
    block_docs: int | None = None,
) -> DataFrame:
    """``docs`` with ``mix_slot``, ``mix_offset`` and ``on_target``.

    Read in the order of ``mix_slot, mix_offset``, the sources follow their
    weights, each less than a block from its target.  ``on_target`` is true up to the slot in which the first source
    runs out; from there the sources that remain keep their proportions.  No document is
    left out or repeated.  A block has ``BLOCK_DOCS`` documents, or a millionth of a
    mix of more than 67 million, unless ``block_docs`` says otherwise.  Without ``weights``, a source's weight is its number
    of documents to the power of ``smoothing``, which lifts small sources.
    Within a source the order is random but fixed.  A null source is a source;
    sources without a given weight get the smallest one.  The number of
    sources is expected to be small: one row for each reaches the driver.
    """
    added = ("mix_slot", "mix_offset", "on_target")
    kept = [c for c in docs.columns if c.lower() not in added]
    source, position = F.col(f"`{source_column}`").cast("string"), F.xxhash64(f"`{id_column}`")
    rows = docs.select(
        source.alias("source"),
        F.shiftrightunsigned(position, 52).cast("int").alias("cell"),
        position.alias("position"),
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("data"),
    )
    # Numbers within a source, however large: a running count over cells of
    # the hashed id plus the place within the cell.
    cells = rows.groupBy("source", "cell").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select("source", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    sizes = {r["source"]: r["n"] for r in cells.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    names = sorted(sizes, key=lambda s: (s is not None, s))
    if weights is None:
        wanted = [sizes[s] ** smoothing for s in names]
    else:
        wanted = [weights.get(s) or min(w for w in weights.values() if w > 0) for s in names]
    shares = [max(1, round(w / sum(wanted) * _WHOLE)) for w in wanted]
    block_docs = block_docs or max(BLOCK_DOCS, -(-sum(sizes.values()) // MOST_BLOCKS))
    segments, end = _segments(shares, [sizes[s] for s in names], block_docs)
    states = literal_rows(docs.sparkSession, segments, "slot: long, start: long, base: array<long>, taken: array<long>")
    blocks = [-(-sizes[s] // block_docs) for s in names]
    # Stored, so that Spark knows its size when it plans the join with the documents.
    timetable = materialize(
        states.repartition("slot").mapInArrow(_timetable_task(names, shares, blocks), "source string, block long, at long"),
        "mix-timetable",
    )

    within = Window.partitionBy("source", "cell").orderBy("position", F.xxhash64("data"))
    numbered = (
        rows.withColumn("place", F.row_number().over(within) - 1)
        .alias("d")
        .join(
            starts.alias("s"),
            F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.cell") == F.col("s.cell")),
        )
        .select("d.source", "data", (F.col("start") + F.col("place")).alias("number"))
    )
    placed = numbered.withColumn("block", F.floor(F.col("number") / block_docs)).alias("n").join(
        timetable.alias("t"),
        F.col("n.source").eqNullSafe(F.col("t.source")) & (F.col("n.block") == F.col("t.block")),
    )
    return placed.select(
        "data.*",
        F.col("at").alias("mix_slot"),
        (F.col("number") % block_docs).cast("int").alias("mix_offset"),
        (F.col("at") < end).alias("on_target"),
    )


def in_mix_order(docs: DataFrame, **options) -> DataFrame:
    """The columns of ``docs``, laid out in partitions that follow the mix."""
    order = ["mix_slot", "mix_offset"]
    return mixed(docs, **options).repartitionByRange(*order).sortWithinPartitions(*order).select(*[F.col(f"`{c}`") for c in docs.columns])
