"""Whitening of embeddings by pivoted Cholesky and one-sided Jacobi.

Vectors are counted in whole steps, so equal ones are recognised and their sums are exact. Spark
adds up the centred scatter matrix of the distinct vectors. Its pivoted Cholesky factor ``L`` is
triangular, and rotating the columns of ``L`` until they are orthogonal solves the eigenproblem
of ``L L'`` without forming it again: the squared column norms are the eigenvalues, and the
normalised columns the components, small ones as accurate as large ones.

The driver sees sums per dimension and one matrix of dimensions times dimensions, never rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldenlake.session import stored
from goldenlake.sources.tables import read_table

STEPS = 256
COMPONENTS = 4
SLICE_ROWS = 4096


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L L' = matrix`` for a symmetric matrix without negative eigenvalues. Each
    column takes the largest remaining diagonal entry as its pivot, so with its rows in pivot
    order ``L`` is triangular; it has as many columns as the matrix has rank."""
    rest = np.array(matrix, float)
    least = len(rest) * np.finfo(float).eps * max(rest.diagonal().max(initial=0), 0)
    columns = []
    for _ in range(len(rest)):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        columns.append(column)
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0
    return np.array(columns).T if columns else np.zeros((len(rest), 0))


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal, longest first. Every turn
    rotates pairs of columns that have none in common, until no pair needs it."""
    columns = factor.T.copy()
    count = len(columns)
    order = np.arange(count + count % 2)
    turned = count > 1
    while turned:
        turned = False
        for _ in range(len(order) - 1):
            one, other = order[:len(order) // 2], order[::-1][:len(order) // 2]
            real = np.maximum(one, other) < count
            one, other = one[real], other[real]
            p, q = columns[one], columns[other]
            pp, qq, pq = (np.einsum("ij,ij->i", a, b) for a, b in ((p, p), (q, q), (p, q)))
            needed = np.abs(pq) > 4 * count * np.finfo(float).eps * np.sqrt(pp * qq)
            if needed.any():
                turned = True
                zeta = (qq - pp)[needed] / (2 * pq[needed])
                tangent = np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta))
                cosine = (1 / np.hypot(1, tangent))[:, None]
                sine = cosine * tangent[:, None]
                p, q = p[needed], q[needed]
                columns[one[needed]] = cosine * p - sine * q
                columns[other[needed]] = sine * p + cosine * q
            order[1:] = np.roll(order[1:], 1)
    return columns[np.argsort(-(columns ** 2).sum(axis=1), kind="stable")].T


@dataclass(frozen=True)
class Whitening:
    """What the distinct vectors share: their number, the sums of their steps, the components
    as columns, and the eigenvalue of each component. ``total`` is the covariance's trace."""

    count: int
    sums: list[int]
    components: np.ndarray
    values: np.ndarray
    total: float

    def centred(self, steps: np.ndarray) -> np.ndarray:
        return steps - np.array([s / self.count for s in self.sums])

    def project(self, steps: np.ndarray) -> np.ndarray:
        """Coordinates of each row on the components, each of variance 1 over the fit."""
        return self.centred(steps) @ self.components / np.sqrt(self.values)

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """Exact sums of (count * steps - sums) ** 2; None where a sum exceeds 64 bits."""
        most = self.count * float(np.abs(steps).max(initial=0)) + max(map(abs, self.sums))
        fits = len(self.sums) * most * most < 2 ** 62
        kind = np.int64 if fits else object
        apart = steps.astype(kind) * self.count - np.array(self.sums, kind)
        found = (apart * apart).sum(axis=1).tolist()
        return found if fits else [x if x < 2 ** 63 else None for x in found]


def _steps(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _slices(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def _sums(batches):
    """Per dimension: the rows of a task and the sums of their steps, as upper and lower half."""
    count, upper, lower = 0, 0, 0
    for batch in _slices(batches):
        steps = _steps(batch.column("steps"))
        count += len(steps)
        upper = upper + (steps >> 32).sum(axis=0)
        lower = lower + (steps & 0xFFFFFFFF).sum(axis=0)
    if count:
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(upper))), pa.array(np.full(len(upper), count)),
             pa.array(upper), pa.array(lower)], ["dimension", "n", "upper", "lower"])


def _products(vectors_of):
    """Sums over a task's rows of the products of every two entries of ``vectors_of(steps)``."""
    def products(batches):
        total = None
        for batch in _slices(batches):
            vectors = vectors_of(_steps(batch.column("steps")))
            total = vectors.T @ vectors if total is None else total + vectors.T @ vectors
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])
    return products


def _covariance(fit: DataFrame, count: int, vectors_of) -> np.ndarray:
    rows = (fit.mapInArrow(_products(vectors_of), "place long, total double")
            .groupBy("place").agg(F.sum("total").alias("total")).toArrow())
    entries = np.empty(rows.num_rows)
    entries[rows["place"].to_numpy()] = rows["total"].to_numpy()
    size = int(np.sqrt(len(entries)))
    return entries.reshape(size, size) / count


def fit_whitening(fit: DataFrame) -> Whitening | None:
    """The components of ``fit`` (steps: arrays of long, all of one length), up to
    ``COMPONENTS`` of those with some variance. None if there are no rows or no entries."""
    rows = fit.mapInArrow(_sums, "dimension long, n long, upper long, lower long").groupBy(
        "dimension").agg(F.sum("n").alias("n"), *[
            F.sum(F.col(part).cast("decimal(38,0)")).alias(part) for part in ("upper", "lower")
        ]).orderBy("dimension").collect()
    if not rows:
        return None
    count = rows[0]["n"]
    sums = [(int(row["upper"]) << 32) + int(row["lower"]) for row in rows]
    centre = np.array([s / count for s in sums])
    covariance = _covariance(fit, count, lambda steps: steps - centre)
    columns = orthogonal_columns(pivoted_cholesky(covariance))[:, :COMPONENTS]
    values = (columns ** 2).sum(axis=0)
    return Whitening(count, sums, columns / np.sqrt(values), values, float(covariance.trace()))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector's whitened coordinates: vec_id, component (from 1, by falling variance), n,
    deviation, whitened, explained, identity_error.

    Entries are counted in steps of 1/256, rounded down. The components are fitted on every
    distinct vector once; ``n`` is their number and ``deviation`` the exact squared distance of
    ``n`` times the vector from their sum, null beyond 64 bits. ``explained`` is the component's
    share of the variance, and ``identity_error`` the largest entry of the whitened covariance
    minus the identity.

    Vectors that are null, of another length than most, or hold entries that are null, not
    finite or of 2 ** 63 steps or more have no rows. Components without variance are left out,
    so equal vectors, a single one or an empty table give no rows. Repeated rows and null ids
    are kept; further columns are ignored."""
    vector = F.col(vector_col).cast("array<double>")
    usable = vectors.select(F.col(id_col).alias("vec_id"), vector.alias("vector")).where(
        F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < 2.0 ** 63 / STEPS)))
    length = usable.groupBy(F.size("vector").alias("size")).count().orderBy(
        F.desc("count"), "size").first()
    rows = usable.where(F.size("vector") == (length["size"] if length else 0)).select(
        "vec_id", F.transform("vector", lambda v: F.floor(v * STEPS)).alias("steps"))
    fit = stored(rows.select("steps").distinct(), "distinct-steps")
    model = fit_whitening(fit)
    schema = "vec_id {}, component int, n long, deviation long, whitened double, " \
        "explained double, identity_error double".format(rows.schema["vec_id"].dataType.simpleString())
    if model is None or not len(model.values):
        return vectors.sparkSession.createDataFrame([], schema)
    identity = np.eye(len(model.values))
    error = float(np.abs(_covariance(fit, model.count, model.project) - identity).max())

    def projected(batches):
        width = len(model.values)
        for batch in _slices(batches):
            steps = _steps(batch.column("steps"))
            row = np.repeat(np.arange(len(steps)), width)
            component = np.tile(np.arange(width), len(steps))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(row)),
                pa.array((component + 1).astype(np.int32)),
                pa.array(np.full(len(row), model.count)),
                pa.array(model.deviations(steps), pa.int64()).take(pa.array(row)),
                pa.array(model.project(steps).ravel()),
                pa.array((model.values / model.total)[component]),
                pa.array(np.full(len(row), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(projected, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first whitened coordinates of all ``embeddings``."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
