"""Whitening embeddings along their principal components.

The components are the right singular vectors of the centred rows, found by
Golub-Kahan-Lanczos bidiagonalisation with blocks of vectors.  Every pass over
the rows multiplies them with a block and the result with the transposed rows.
What comes back, orthogonalised against all blocks before, is the next block.
The singular value decomposition of the small matrix that links the blocks gives
the components.  A block is as wide as the number of components asked for, so
equal singular values are found however often they occur, and few passes do.

Left vectors have one entry per row of the table and are never stored: each is
the rows times a short vector, and those short vectors are kept instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotscope.llm.vector_search import vector_matrix
from slotscope.session import materialize

ROWS_AT_ONCE = 4096
PRECISION = 1e-13  # of singular vectors, relative to the largest singular value
WHITENED = "id long, component int, n long, deviation long, whitened double"


class Centre(NamedTuple):
    """The number of rows and the exact sums of their columns."""

    n: int
    sums: np.ndarray

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        """``n`` times the centred rows, exact."""
        wide = np.pad(rows, ((0, 0), (0, len(self.sums) - rows.shape[1])))
        return wide * self.n - self.sums

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return self.scaled(rows) / self.n


def _row_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            yield part.column(0), vector_matrix(part.column(1))


def _summed(vectors: DataFrame, work: Callable[[np.ndarray], np.ndarray], length: int, kind: type = np.float64) -> np.ndarray:
    """The sum of ``work`` over all blocks of rows; only ``length`` numbers reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, kind)
        for _, rows in _row_blocks(batches):
            total += work(rows)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length)), pa.array(total)], names=["place", "value"])

    value_type = "long" if kind is np.int64 else "double"
    sums = vectors.mapInArrow(run, f"place long, value {value_type}").groupBy("place").agg(F.sum("value"))
    total = np.zeros(length, kind)
    for place, value in sums.collect():
        total[place] = value
    return total


def _orthonormal(block: np.ndarray, others: np.ndarray, least: float) -> np.ndarray:
    """A basis of what ``block`` adds to the span of ``others``."""
    for _ in range(2):
        block = block - others @ (others.T @ block)
    basis, sizes, _ = np.linalg.svd(block, full_matrices=False)
    basis = basis[:, sizes > least]
    return np.linalg.qr(basis - others @ (others.T @ basis))[0]


def principal_components(vectors: DataFrame, centre: Centre, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors as columns and their singular values, largest first.

    Directions without any deviation are left out, so there may be fewer than
    ``count``.
    """
    width = len(centre.sums)
    count = min(count, width)
    right = _orthonormal(np.random.default_rng(0).standard_normal((width, count)), np.zeros((width, 0)), 0.0)
    left, back = np.zeros((width, 0)), np.zeros((width, 0))  # left vectors are rows @ left; back = rows.T @ rows @ left
    block, largest = right, 0.0
    while True:
        ahead = block - left @ (back.T @ block)

        def products(rows: np.ndarray, ahead: np.ndarray = ahead) -> np.ndarray:
            own = centre.centred(rows)
            forth = own @ ahead
            return np.concatenate([(own.T @ forth).ravel(), (forth.T @ forth).ravel()])

        size = block.shape[1]
        both = _summed(vectors, products, width * size + size * size)
        returned, squares = both[: width * size].reshape(width, size), both[width * size :].reshape(size, size)
        overlap = left.T @ returned
        ahead, returned, squares = ahead - left @ overlap, returned - back @ overlap, squares - overlap.T @ overlap
        lengths, turned = np.linalg.eigh(squares)
        largest = max(largest, lengths[-1])
        lasting = lengths > max(largest * 1e-26, 0.0)
        turned = turned[:, lasting] / np.sqrt(lengths[lasting])
        left, back = np.hstack([left, ahead @ turned]), np.hstack([back, returned @ turned])

        before, values, after = np.linalg.svd(back.T @ right, full_matrices=False)
        found = right @ after.T[:, :count]
        rest = np.linalg.norm(back @ before[:, :count] - found * values[:count], axis=0)
        block = _orthonormal(returned @ turned, right, PRECISION * np.sqrt(largest))
        right = np.hstack([right, block])
        if not block.shape[1] or (len(values) >= count and (rest <= PRECISION * values[0]).all()):
            lasting = values[:count] > 1e-12 * max(values[0], 1e-300) if len(values) else np.zeros(0, bool)
            return found[:, : len(lasting)][:, lasting], values[:count][lasting]


def _exact_deviations(scaled: np.ndarray) -> pa.Array:
    """Each row's sum of squares; null where it is beyond 64 bits."""
    about = (scaled.astype(np.float64) ** 2).sum(axis=1)
    sums = (scaled * scaled).sum(axis=1)  # right up to 63 bits, whatever overflows on the way
    for at in np.flatnonzero((about > 2.0**62) & (about < 2.0**64)):
        exact = sum(int(x) ** 2 for x in scaled[at])
        about[at] = 0.0 if exact < 1 << 63 else np.inf
    return pa.array(sums, mask=about > 2.0**62)


def whitened(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Every row's coordinates on the principal components, each scaled to variance one.

    ``vectors`` has ``id long, vector array<long>``; all its rows are fitted and
    returned, repeated ones too, and shorter vectors are filled up with zeros.
    Per row and component, numbered from 1 by falling variance: ``n``, the rows
    fitted; ``deviation``, the exact sum of squares of ``n * vector - sums``,
    null where it exceeds 64 bits; ``whitened``; ``explained``, the component's
    share of the whole variance; ``identity_error``, the largest difference of
    the covariance of all results from the identity.  Components without variance
    are left out, so equal rows, or none, give no result.
    """
    stored = materialize(vectors.select("id", "vector"), "whitening-rows")
    size = stored.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first()
    n, width = size["n"], max(size["width"] or 0, 1)
    wide = lambda rows: np.pad(rows.sum(axis=0), (0, width - rows.shape[1]))
    centre = Centre(n, _summed(stored, wide, width, np.int64))
    found, values = principal_components(stored, centre, components) if n else (np.zeros((width, 0)), np.zeros(0))
    variances, count = values**2 / max(n, 1), len(values)
    projection = found / np.sqrt(variances)

    def moments(rows: np.ndarray) -> np.ndarray:
        own = centre.centred(rows)
        white = own @ projection
        return np.concatenate([[(own * own).sum()], white.sum(axis=0), (white.T @ white).ravel()])

    total = _summed(stored, moments, 1 + count + count * count) / max(n, 1)
    means = total[1 : count + 1]
    error = np.abs(total[count + 1 :].reshape(count, count) - np.outer(means, means) - np.eye(count)).max(initial=0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows in _row_blocks(batches):
            each = pa.array(np.repeat(np.arange(len(ids)), count))
            scaled = centre.scaled(rows)
            columns = [
                ids.take(each),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(ids))),
                pa.array(np.full(len(each), n)),
                _exact_deviations(scaled).take(each),
                pa.array((scaled / n @ projection).ravel()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in WHITENED.split(", ")])

    shares = F.array(*[F.lit(float(v / total[0])) for v in variances]).cast("array<double>")
    return stored.mapInArrow(run, WHITENED).select(
        "*", F.get(shares, F.col("component") - 1).alias("explained"), F.lit(float(error)).alias("identity_error")
    )
