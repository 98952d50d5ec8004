"""Whitened vectors against a full eigendecomposition of the covariance."""

from __future__ import annotations

import numpy as np
import pytest

from slotscope.llm.whitening import whitened

VECTORS = "id long, vector array<long>"


def _compared(spark, rows: np.ndarray, components: int) -> list:
    """The result, after checking every row of it against numpy."""
    got = whitened(spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], VECTORS).repartition(3), components).collect()
    centred = rows - rows.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(rows))
    values, vectors = values[::-1], vectors[:, ::-1]
    for row in got:
        k = row["component"] - 1
        exact = sum(int(len(rows) * x - s) ** 2 for x, s in zip(rows[row["id"]], rows.sum(axis=0)))
        assert row["deviation"] == exact and row["n"] == len(rows)
        assert row["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert row["identity_error"] < 1e-9
        if np.delete(abs(values - values[k]), k).min() > 1e-6 * values[0]:  # else any turn of the vectors is as good
            white = centred[row["id"]] @ vectors[:, k] / np.sqrt(values[k])
            assert abs(row["whitened"]) == pytest.approx(abs(white), abs=1e-8)
    return got


def test_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(1)
    rows = np.floor(rng.standard_normal((500, 40)) * np.geomspace(2000, 3, 40)).astype(np.int64) + 100_000
    assert len(_compared(spark, rows, 8)) == 500 * 8


def test_equal_variances_are_all_found(spark):
    # Ten dimensions of exactly the same variance, no two of them correlated.
    rows = np.vstack([np.eye(10, dtype=np.int64), -np.eye(10, dtype=np.int64)]) * 50 + 100_000
    got = _compared(spark, rows, 8)
    assert len(got) == 20 * 8 and {round(r["explained"], 9) for r in got} == {0.1}


def test_dimensions_without_variance_give_no_component(spark):
    rng = np.random.default_rng(2)
    rows = np.hstack([rng.integers(0, 1000, (60, 3)), np.full((60, 9), 7)])
    assert {r["component"] for r in _compared(spark, rows, 8)} == {1, 2, 3}


def test_odd_tables(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert whitened(empty).count() == 0
    assert whitened(spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], VECTORS)).count() == 0
    repeated = whitened(spark.createDataFrame([(1, [5]), (1, [5]), (2, [9, 0]), (3, [4, 3])], VECTORS)).collect()
    assert len(repeated) == 8 and {r["n"] for r in repeated} == {4}


def test_deviations_beyond_64_bits_are_null(spark):
    rows = [(i, [(3_000_000_000 if i == 0 else 1), i]) for i in range(3)]
    got = {r["id"]: r["deviation"] for r in whitened(spark.createDataFrame(rows, VECTORS)).collect()}
    assert got[0] is None
    assert got[1] == (3 - 3_000_000_002) ** 2 + 0
