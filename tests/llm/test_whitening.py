"""Whitening against numpy's own eigenvectors, and odd vectors made up for the test."""

import math

import numpy as np
import pytest

from goldenlake.llm.whitening import (orthogonal_columns, pivoted_cholesky, whiten,
                                      whitened_embeddings)


@pytest.mark.parametrize("size, rank", [(1, 1), (2, 2), (7, 7), (9, 4), (30, 30)])
def test_factor_gives_eigenvalues_and_components(size, rank):
    random = np.random.default_rng(size)
    half = random.normal(size=(size, rank)) * np.geomspace(1, 1e-3, rank)
    matrix = half @ half.T
    factor = pivoted_cholesky(matrix)
    assert factor.shape == (size, rank)
    assert np.allclose(factor @ factor.T, matrix, atol=1e-13)
    columns = orthogonal_columns(factor)
    values = (columns ** 2).sum(axis=0)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-9, atol=1e-13)
    unit = columns / np.sqrt(values)
    assert np.allclose(unit.T @ unit, np.eye(rank), atol=1e-12)


def _expected(rows):
    """(n, deviation per id, coordinates per id up to sign, shares) by plain numpy."""
    steps = {i: tuple(math.floor(256 * float(np.float32(c))) for c in v) for i, v in rows}
    fit = np.array(sorted(set(steps.values())), float)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    sums = [int(s) for s in fit.sum(axis=0)]
    deviation = {i: sum((len(fit) * x - s) ** 2 for x, s in zip(v, sums)) for i, v in steps.items()}
    whitened = {i: (np.array(v) - fit.mean(axis=0)) @ vectors / np.sqrt(values) for i, v in steps.items()}
    return len(fit), deviation, whitened, values / values.sum()


def test_coordinates_match_plain_eigenvectors(spark):
    random = np.random.default_rng(5)
    vectors = (random.normal(size=(400, 6)) * [5, 4, 3, 2, 1, 0.5]).astype(np.float32).tolist()
    rows = list(enumerate(vectors + vectors[:100] + [vectors[0]] * 200))
    found = whiten(spark.createDataFrame(
        [(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, component string")).collect()
    n, deviation, whitened, shares = _expected(rows)
    assert len(found) == 4 * len(rows)
    sign = {c: np.sign(r.whitened * whitened[r.vec_id][c - 1]) for r in found
            if r.vec_id == 1 for c in [r.component]}
    for r in found:
        assert (r.n, r.deviation) == (n, deviation[r.vec_id])
        assert r.whitened == pytest.approx(
            sign[r.component] * whitened[r.vec_id][r.component - 1], abs=1e-9)
        assert r.explained == pytest.approx(shares[r.component - 1], rel=1e-9)
        assert r.identity_error < 1e-9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 1.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (None, [3.0, 1.0]), (4, None),
            (5, [nan, 1.0]), (6, [inf, 0.0]), (7, [None, 1.0]), (8, [1.0]), (9, [])]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted((r.vec_id or 0, r.component) for r in found) == [
        (0, 1), (0, 2), (1, 1), (1, 2), (2, 1), (2, 1), (2, 2), (2, 2)]
    assert {r.n for r in found} == {3}


def test_far_and_huge_entries_stay_exact(spark):
    rows = [(i, [float(2 ** 40 + i), float(i % 3)]) for i in range(6)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    steps = [(256 * (2 ** 40 + i), 256 * (i % 3)) for i in range(6)]
    sums = [sum(x) for x in zip(*steps)]
    deviation = {i: sum((6 * x - s) ** 2 for x, s in zip(v, sums)) for i, v in enumerate(steps)}
    assert {r.vec_id: r.deviation for r in found} == deviation
    assert max(r.identity_error for r in found) < 1e-4


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, [])]])
def test_without_variance_there_are_no_components(spark, rows):
    assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect() == []


def test_embeddings_table(spark, data_root):
    found = whitened_embeddings(spark, f"{data_root}/odd").collect()
    table = spark.read.parquet(f"{data_root}/odd/embeddings.parquet").collect()
    rows = [(r.vec_id, r.embedding) for r in table if r.embedding is not None]
    n, deviation, whitened, _ = _expected(rows)
    assert {(r.vec_id, r.n, r.deviation) for r in found} == {(i, n, d) for i, d in deviation.items()}
    assert all(abs(abs(r.whitened) - abs(whitened[r.vec_id][r.component - 1])) < 1e-6 for r in found)
