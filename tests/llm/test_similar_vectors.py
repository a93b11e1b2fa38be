"""Links and groups of similar vectors against all pairs, on vectors made up for the test."""

import numpy as np
import pytest

from goldenlake.llm import similar_vectors
from goldenlake.llm.similar_vectors import similar_embeddings

SCHEMA = "vec_id long, embedding array<float>, component string"


def _expected(rows):
    """(id, links, smallest linked id, kept) by comparing all pairs of usable rows."""
    usable = {i: v for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    ids, vectors = np.array(list(usable)), np.array(list(usable.values()), np.float32).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = vectors @ vectors.T >= 0.95
    least = ids.copy()
    while True:
        reached = np.where(near, least, ids.max()).min(axis=1)
        if (reached == least).all():
            break
        least = reached
    found = {i: (i, int(n) - 1, int(c), i == c) for i, n, c in zip(ids.tolist(), near.sum(axis=1), least)}
    return sorted(found.get(i, (i, 0, i, True)) for i, _ in rows)


def _around(random, centre, count, spread):
    """Unit vectors at distances of about ``spread`` from ``centre``."""
    found = centre + random.normal(size=(count, len(centre))) * spread / np.sqrt(len(centre))
    return found / np.linalg.norm(found, axis=1, keepdims=True)


@pytest.mark.parametrize("size, cell_rows", [(64, 1 << 14), (20, 100)])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, size, cell_rows):
    monkeypatch.setattr(similar_vectors, "CELL_ROWS", cell_rows)
    random = np.random.default_rng(size)
    centres = _around(random, np.zeros(size), 40, 1)
    # A large tight group with others at its edge, looser groups, a chain, and exact copies.
    vectors = np.concatenate([
        _around(random, np.zeros(size), 500, 1), _around(random, centres[0], 400, 0.1),
        _around(random, centres[0], 60, 0.3), *[_around(random, c, 8, 0.2) for c in centres],
        [centres[1] * np.cos(t) + centres[2] * np.sin(t) for t in np.arange(0, 1.5, 0.2)],
        np.repeat(centres[3:5], 50, axis=0), 7 * centres[3:5]])
    order = random.permutation(len(vectors))
    rows = [(i, vectors[k].tolist()) for i, k in enumerate(order.tolist())]
    docs = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    found = similar_vectors.similar_vectors(docs).collect()
    assert sorted(map(tuple, found)) == _expected(rows)


def test_odd_vectors_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 0.0]), (4, None), (5, [float("nan"), 1.0]),
            (6, [None, 1.0]), (7, [float("inf"), 1.0]), (8, [1.0]), (9, [])]
    docs = spark.createDataFrame([(i, v, "x") for i, v in [*rows, (None, [1.0, 0.0]), rows[0]]], SCHEMA)
    found = similar_vectors.similar_vectors(docs).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0] or 0) == [
        (None, 0, None, False), (1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False),
        *[(i, 0, i, True) for i in range(3, 10)]]


def test_empty_table(spark):
    assert similar_vectors.similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_embeddings_table(spark, data_root):
    table = spark.read.parquet(f"{data_root}/odd/embeddings.parquet").collect()
    found = similar_embeddings(spark, f"{data_root}/odd").collect()
    assert sorted(map(tuple, found)) == _expected([(r.vec_id, r.embedding) for r in table])
