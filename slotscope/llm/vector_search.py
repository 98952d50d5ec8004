"""Exact top-k inner-product search over integer vectors, with block pruning.

The candidates are dealt into groups that fit in a task's memory, and every group
is asked all queries; the best matches of all groups are then merged.  So the
candidates are shuffled once, and only the queries, far fewer, are copied.

Inside a pair of blocks, every vector is summarized per segment by its mean and deviation.
For two vectors the product of a segment of length n is at most
``n * (mean * mean' + deviation * deviation')``, which is the same statement as
the lower bound on their distance.  The bounds of a few long segments rule out
most candidates, those of many short segments most of the rest, and only the
survivors are multiplied out.  The k-th best score found so far is the bar to
pass, so it rises from block to block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 1024
ROW_BLOCK = 4096
GROUP_ROWS = 1 << 18  # candidates that a task holds, about
LEVELS = (4, 16)  # segments per vector, coarse to fine


def quantized(vectors: DataFrame, id_column: str, vector_column: str, scale: int = 256) -> DataFrame:
    """``id, vector`` with every component as ``floor(scale * x)``.

    Rows whose vector is null or has a null or non-finite component are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (
        vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
        .where(F.col("id").isNotNull() & F.col("v").isNotNull() & F.forall("v", finite))
        .select("id", F.transform("v", lambda x: F.floor(x * scale).cast("long")).alias("vector"))
    )


def vector_matrix(column: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    width = int(lengths.max(initial=1)) or 1
    if (lengths == width).all():
        return flat.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def _widened(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))) if matrix.shape[1] < width else matrix


def _segment_statistics(matrix: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations per segment, weighted so that the product of two
    rows bounds the inner product of the vectors."""
    parts = np.array_split(matrix.astype(np.float64), min(segments, matrix.shape[1]), axis=1)
    root = [np.sqrt(p.shape[1]) for p in parts]
    means = [p.mean(axis=1) * r for p, r in zip(parts, root)]
    deviations = [p.std(axis=1) * r for p, r in zip(parts, root)]
    return np.stack(means + deviations, axis=1)


class _Best:
    """The k best candidates so far of each query in a block."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.k = ids, queries, k
        self.found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 2 for _ in ids]
        self.bar = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        width = max(rows.shape[1], self.queries.shape[1])
        rows, queries = _widened(rows, width), _widened(self.queries, width)
        open_pairs = np.ones((len(queries), len(rows)), bool)
        for segments in LEVELS:
            bound = _segment_statistics(queries, segments) @ _segment_statistics(rows, segments).T
            # Rounding must never rule out a candidate that ties with the bar.
            open_pairs &= bound + 1e-6 * np.abs(bound) + 1 >= self.bar[:, None]
            if self.bar[0] == -np.inf:
                self._seed(queries, ids, rows, bound)
                open_pairs &= bound + 1e-6 * np.abs(bound) + 1 >= self.bar[:, None]
        for q in np.flatnonzero(open_pairs.any(axis=1)):
            at = np.flatnonzero(open_pairs[q] & (ids != self.ids[q]))
            self._keep(q, ids[at], rows[at] @ queries[q])

    def _seed(self, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, bound: np.ndarray) -> None:
        """A first bar: the k-th score among the candidates with the best bounds."""
        for q in range(len(queries)):
            at = np.argpartition(-bound[q], min(4 * self.k, len(ids) - 1))[: 4 * self.k + 1]
            scores = np.sort(rows[at[ids[at] != self.ids[q]]] @ queries[q])[::-1]
            if len(scores) >= self.k:
                self.bar[q] = scores[self.k - 1]

    def _keep(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.found[q][0], ids]), np.concatenate([self.found[q][1], scores])
        order = np.lexsort((ids, -scores))[: self.k]
        self.found[q] = ids[order], scores[order]
        if len(order) == self.k:
            self.bar[q] = max(self.bar[q], scores[order[-1]])


def _pack_task(block_rows: int):
    """Rows to blocks: each output row holds up to ``block_rows`` ids and vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                part = batch.slice(start, block_rows)
                ids = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
                columns = [pa.array([ids.tobytes()], pa.binary()), pa.array([vector_matrix(part.column(1)).tobytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["ids", "vectors"])

    return run


def _unpacked(ids: pa.Scalar, vectors: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids.as_buffer(), np.int64)
    return numbers, np.frombuffer(vectors.as_buffer(), np.int64).reshape(len(numbers), -1)


def _search_task(k: int):
    """Blocks come group by group: first the candidates, then the queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, candidates = None, []
        for batch in batches:
            for own, asks, ids, vectors in zip(*batch.columns):
                if own != group:
                    group, candidates = own, []
                if not asks.as_py():
                    candidates.append(_unpacked(ids, vectors))
                    continue
                best = _Best(*_unpacked(ids, vectors), k)
                for block in candidates:
                    best.add(*block)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(best.ids, [len(found) for found, _ in best.found])),
                        pa.array(np.concatenate([found for found, _ in best.found])),
                        pa.array(np.concatenate([scores for _, scores in best.found])),
                    ],
                    names=["query_id", "id", "score"],
                )

    return run


def top_k_products(queries: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, id, score``: each query's k rows with the highest
    inner product, ties to the smaller id.

    Both inputs have ``id long, vector array<long>`` (see ``quantized``).  A row
    with the query's own id is no candidate.  Queries that repeat an id are
    asked once; rows that repeat an id are candidates each.  With fewer than k
    candidates all are returned; vectors of unequal length are compared as if
    filled up with zeros.
    """
    blocks = -(-rows.count() // ROW_BLOCK)
    # Enough groups to keep all cores busy, and more only where memory asks for it.
    busy = min(blocks, 4 * rows.sparkSession.sparkContext.defaultParallelism)
    n_groups = max(1, busy, blocks * ROW_BLOCK // GROUP_ROWS)
    packed = "ids binary, vectors binary"
    candidates = rows.select("id", "vector").mapInArrow(_pack_task(ROW_BLOCK), packed)
    asked = queries.groupBy("id").agg(F.max("vector").alias("vector")).mapInArrow(_pack_task(QUERY_BLOCK), packed)
    dealt = candidates.select(F.pmod(F.xxhash64("ids"), F.lit(n_groups).cast("long")).alias("group"), F.lit(False).alias("asks"), "*")
    copied = asked.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_groups - 1).cast("long"))).alias("group"), F.lit(True).alias("asks"), "*")
    found = (
        dealt.unionByName(copied)
        .repartition(n_groups, "group")
        .sortWithinPartitions("group", "asks")
        .mapInArrow(_search_task(k), "query_id long, id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
