"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

The ring is divided into equal cells, each owned by the next virtual node
clockwise.  A row's key decides its cell.  Every shard takes rows up to its
share, first from its own cells; rows that overflow a full shard continue
clockwise to the next one with room.  Shares differ by at most one row, so
shard sizes do too, and a change in the number of shards moves only the cells
that change owner and the overflow.

Only the row counts of the cells, whose number is fixed, reach the driver.
Where each run of rows goes is worked out from them and joined back.
"""

from __future__ import annotations

import bisect
import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELLS = 4096
VIRTUAL_NODES = 64


def cell_owners(n_shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS) -> list[int]:
    """The shard owning each cell of the ring."""
    point = lambda s, v: int.from_bytes(hashlib.sha256(f"{s}/{v}".encode()).digest()[:8], "big") * cells >> 64
    nodes = sorted((point(s, v), s) for s in range(n_shards) for v in range(virtual_nodes))
    return [nodes[bisect.bisect_left(nodes, (cell, 0)) % len(nodes)][1] for cell in range(cells)]


def bounded_runs(counts: dict[int, int], owners: Sequence[int], n_shards: int) -> list[dict[str, int]]:
    """Runs of each cell's rows with the shard and first slot they get."""
    total = sum(counts.values())
    room = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    filled, runs, overflow = [0] * n_shards, [], []

    def place(cell: int, first: int, last: int, shard: int) -> int:
        taken = min(last - first, room[shard] - filled[shard])
        if taken:
            runs.append({"cell": cell, "first": first, "last": first + taken, "shard": shard, "slot": filled[shard]})
            filled[shard] += taken
        return first + taken

    for cell in sorted(counts):
        first = place(cell, 0, counts[cell], owners[cell])
        if first < counts[cell]:
            overflow.append((cell, first))
    clockwise = list(range(1, len(owners) + 1))  # the next cell that may have room

    def next_open(cell: int) -> int:
        path, at = [], cell % len(owners)
        while filled[owners[at]] == room[owners[at]]:
            path.append(at)
            at = clockwise[at] % len(owners)
        for step in path:
            clockwise[step] = at
        return at

    for cell, first in overflow:
        while first < counts[cell]:
            first = place(cell, first, counts[cell], owners[next_open(cell)])
    return runs


def literal_rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A few rows as a DataFrame, carried in the plan as one literal."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def with_shards(rows: DataFrame, key: Column, n_shards: int, tie_columns: Sequence[str] = ()) -> DataFrame:
    """``rows`` with an ``int`` column ``shard`` and a ``long`` column ``slot``.

    Shard sizes differ by at most one row; slots number a shard's rows from 0
    without gaps.  Equal keys share a cell, and ``tie_columns`` order them.
    Existing columns named ``shard`` or ``slot`` are replaced.  A null key is a
    key like any other; an empty input gives an empty result.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    position = F.xxhash64(key)
    cell = F.shiftrightunsigned(position, 52).cast("int")
    counts = {r["cell"]: r["n"] for r in rows.groupBy(cell.alias("cell")).agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = literal_rows(
        rows.sparkSession,
        bounded_runs(counts, cell_owners(n_shards), n_shards),
        "cell: int, first: long, last: long, shard: int, slot: long",
    )
    order = Window.partitionBy("row.cell").orderBy("row.position", *[F.col(f"row.data.{c}") for c in tie_columns])
    placed = (
        rows.select(F.struct(cell.alias("cell"), position.alias("position"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("data")).alias("row"))
        .select("row", (F.row_number().over(order) - 1).alias("at"))
        .join(
            F.broadcast(runs.alias("run")),  # at most two rows per cell
            (F.col("row.cell") == F.col("run.cell")) & (F.col("at") >= F.col("first")) & (F.col("at") < F.col("last")),
        )
    )
    return placed.select("row.data.*", "run.shard", (F.col("run.slot") + F.col("at") - F.col("first")).alias("slot"))
