"""Near-duplicate embeddings by a subspace pigeonhole join.

Rotated unit vectors are cut into blocks of few dimensions. The squared distance of two vectors
is the sum of their blocks' squared distances, so a pair within the limit is within a block's
proportional share of it in at least one block. Each block is joined by range: its space is
halved along several axes, a vector is filed in its own cell, and looks into every other cell that
comes within reach of it. Pairs in reach in some block are compared exactly, and only in the first
such block, so each link counts once.

Large groups of near copies are recognised first: all vectors within half the limit of a centre are
linked with each other for certain, and are only compared with the few others around the centre.
No pair is written out: comparisons give numbers of links, and for each vector the smallest one
that it is connected with there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldenlake.llm.neighbours import rotated
from goldenlake.operators.components import connected_components
from goldenlake.session import stored
from goldenlake.sources.tables import read_table

COSINE = 0.95
BLOCKS = 4
SAMPLE_ROWS = 4096
SAMPLE_COPIES = 4
CELL_ROWS = 1 << 14
MOST_HALVINGS = 10
TILE_ROWS = 1024
# Room for rounding where candidates are picked; the final comparison has none.
ROOM = 1e-4
LINKS = "key long, links long, least long"


def _matrix(column) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class Cells:
    """Where each block's space is halved, and the centres of large groups of near copies."""

    edges: np.ndarray
    centres: np.ndarray
    limit: float

    def blocks(self, vectors: np.ndarray) -> np.ndarray:
        """The rotated unit vectors, one slice per block."""
        turned = rotated(vectors, 0)
        return turned.reshape(len(turned), len(self.edges), turned.shape[1] // len(self.edges))

    @property
    def reach(self) -> float:
        """The share of the squared distance that one block may have, with room for rounding."""
        return (self.limit / len(self.edges) + ROOM / 100) * (1 + ROOM)

    def places(self, vectors: np.ndarray):
        """(row, cell, whether it is filed there) for every cell that a vector is filed in or
        looks into. Cells with negative numbers are those of the centres."""
        apart = np.sqrt(np.maximum(2 - 2 * vectors @ self.centres.T, 0))
        half = np.sqrt(self.limit) / 2
        own = np.where(apart.min(axis=1, initial=9) < half * (1 - ROOM),
                       apart.argmin(axis=1) if len(self.centres) else 0, -1)
        near = (apart < 3 * half * (1 + ROOM)) & (np.arange(len(self.centres)) > own[:, None])
        row, centre = np.nonzero(near)
        yield row, -1 - centre, np.zeros(len(row), bool)
        row = np.flatnonzero(own >= 0)
        yield row, -1 - own[row], np.ones(len(row), bool)

        others = np.flatnonzero(own < 0)
        halvings = self.edges.shape[1]
        flips = np.arange(1 << halvings)
        flipped = (flips[:, None] >> np.arange(halvings)) & 1
        for block, parts in enumerate(self.blocks(vectors[others]).transpose(1, 0, 2)):
            beyond = parts[:, :halvings] - self.edges[block]
            home = ((beyond > 0) << np.arange(halvings)).sum(axis=1)
            cell = home[:, None] ^ flips
            seen = (beyond * beyond @ flipped.T <= self.reach * (1 + ROOM)) & (cell >= home[:, None])
            row, flip = np.nonzero(seen)
            yield others[row], (block << MOST_HALVINGS) + cell[row, flip], flip == 0


def fit_cells(sample: np.ndarray, rows: int, cosine: float) -> Cells:
    """Cells for ``rows`` vectors like those of ``sample``. They steer the amount of work only."""
    limit = 2 - 2 * cosine
    vectors = unit(sample) if len(sample) else np.zeros((0, 1))
    centres = []
    near = vectors @ vectors.T >= cosine
    left = np.ones(len(vectors), bool)
    while left.any():
        copies = (near & left).sum(axis=1) * left
        if copies.max() < SAMPLE_COPIES:
            break
        group = near[copies.argmax()] & left
        centre = unit(vectors[group].mean(axis=0, keepdims=True))
        centres.append(centre[0])
        left &= ~group
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    blocks = min(BLOCKS, size)
    halvings = min(MOST_HALVINGS, size // blocks, max(0, rows // CELL_ROWS).bit_length())
    single = vectors[left] if left.any() else vectors
    turned = rotated(single, 0).reshape(len(single), blocks, size // blocks)[:, :, :halvings]
    edges = np.median(turned, axis=0) if len(single) else np.zeros((blocks, halvings))
    return Cells(edges, np.array(centres).reshape(-1, vectors.shape[1]), limit)


def _connected(near: np.ndarray, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest key that each row and each column of ``near`` is connected with."""
    most = np.iinfo(np.int64).max
    while True:
        reached = np.minimum(one, np.where(near, other, most).min(axis=1))
        back = np.minimum(other, np.where(near, reached[:, None], most).min(axis=0))
        if (reached == one).all() and (back == other).all():
            return one, other
        one, other = reached, back


def _linked(cells: Cells, cosine: float):
    """Compares rows that look into a cell with those filed there."""
    def within(block: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Pairs in reach in this block; added up entry by entry, so that every task agrees."""
        apart = np.zeros((len(a), len(b)), np.float32)
        for k in range(a.shape[2]):
            apart += (a[:, None, block, k] - b[None, :, block, k]) ** 2
        return apart <= np.float32(cells.reach)

    def tile(block, a, b):
        """(links of a's rows, of b's rows, least keys of both) among pairs that count here."""
        keys, copies, home, vectors, parts = a
        keys_b, copies_b, _, vectors_b, parts_b = b
        if block >= 0:
            one, other = parts[:, block], parts_b[:, block]
            rough = (one * one).sum(1)[:, None] + (other * other).sum(1) - 2 * one @ other.T
            maybe = rough <= cells.reach * (1 + ROOM) + ROOM / 100
        else:
            maybe = np.ones((len(keys), len(keys_b)), bool)
        # Two rows filed in the same cell meet twice.
        maybe &= ~home[:, None] | (keys[:, None] < keys_b)
        rows, columns = np.flatnonzero(maybe.any(axis=1)), np.flatnonzero(maybe.any(axis=0))
        if not len(rows):
            return
        near = maybe[np.ix_(rows, columns)]
        near &= vectors[rows] @ vectors_b[columns].T >= cosine
        if block >= 0 and near.any():
            near &= within(block, parts[rows], parts_b[columns])
            for earlier in range(block):
                near &= ~within(earlier, parts[rows], parts_b[columns])
        kept, kept_b = near.any(axis=1), near.any(axis=0)
        if kept.any():
            near, rows, columns = near[np.ix_(kept, kept_b)], rows[kept], columns[kept_b]
            least, least_b = _connected(near, keys[rows], keys_b[columns])
            yield keys[rows], near @ copies_b[columns], least
            yield keys_b[columns], copies[rows] @ near, least_b

    def rows_of(table: pa.Table, start: int):
        part = table.slice(start, TILE_ROWS)
        vectors = unit(_matrix(part["vector"]))
        return (part["key"].to_numpy(), part["copies"].to_numpy(),
                part["filed"].to_numpy(), vectors, cells.blocks(vectors))

    def compared(asked: pa.Table, filed: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and filed.num_rows:
            cell = asked["cell"][0].as_py()
            block = cell >> MOST_HALVINGS if cell >= 0 else -1
            held = [rows_of(filed, start) for start in range(0, filed.num_rows, TILE_ROWS)]
            for start in range(0, asked.num_rows, TILE_ROWS):
                some = rows_of(asked, start)
                for other in held:
                    found.extend(tile(block, some, other))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["key", "links", "least"]).group_by("key").aggregate(
            [("links", "sum"), ("least", "min")]).select(
                ["key", "links_sum", "least_min"]).rename_columns(["key", "links", "least"])
    return compared


def _placed(cells: Cells):
    def place(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_ROWS):
                part = batch.slice(start, TILE_ROWS)
                for row, cell, filed in cells.places(unit(_matrix(part.column("vector")))):
                    for some in np.array_split(np.arange(len(row)), len(row) // CELL_ROWS + 1):
                        yield pa.RecordBatch.from_arrays(
                            [*part.take(pa.array(row[some])).columns, pa.array(cell[some]),
                             pa.array(filed[some])], ["key", "copies", "vector", "cell", "filed"])
    return place


def _links(rows: DataFrame, cells: Cells, cosine: float) -> DataFrame:
    """key, links, least: partial numbers of links of ``rows`` (key, copies, vector) and the least
    key that a row is connected with. Full cells are dealt out in blocks of rows."""
    placed = stored(rows.mapInArrow(
        _placed(cells), "key long, copies long, vector array<float>, cell long, filed boolean"),
        "placed-vectors")
    filed, centred = placed.where("filed"), F.col("cell") < 0
    groups = filed.where(centred).groupBy("cell").agg(
        F.sum("copies").alias("all"), F.min("key").alias("least"))
    certain = filed.where(centred).join(groups, "cell").select(
        "key", (F.col("all") - F.col("copies")).alias("links"), "least")

    # Members of a centre needn't be compared with each other, and those of cells always are.
    asked = placed.where(~centred | ~F.col("filed"))
    sizes = placed.groupBy("cell").agg(*[
        F.ceil(F.count_if(kind) / CELL_ROWS).cast("int").alias(name) for name, kind in (
            ("held", F.col("filed")), ("looking", ~centred | ~F.col("filed")))])
    sizes = stored(sizes.where("held > 0 and looking > 0"), "cell-sizes")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return side.join(sizes, "cell").select(
            *[F.col(name).alias(name) for name in ("key", "copies", "vector", "cell", "filed")],
            F.pmod(F.xxhash64("key"), F.col(own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    by = ["cell", "held", "looking"]
    compared = dealt(asked, "looking", "held").groupBy(*by).cogroup(
        dealt(filed, "held", "looking").groupBy(*by)).applyInArrow(_linked(cells, cosine), LINKS)
    return certain.unionByName(compared)


def similar_vectors(vectors: DataFrame, cosine: float = COSINE, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors``: how many others have a
    cosine of ``cosine`` or more with it, the smallest id that links lead to, and whether that is
    its own.

    Vectors that are null, all zero, of another length than most, or hold null or non-finite
    components link with nothing. Repeated rows count as one vector and are answered as often as
    they occur; of different vectors under one id, the smallest counts. A null id has no links and
    no component, and isn't kept. Further columns are ignored."""
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                          F.col(vector_col).cast("array<float>").alias("vector"))
    usable = rows.where(
        F.col("vec_id").isNotNull() & F.exists("vector", lambda v: v != 0)
        & F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))))
    length = usable.groupBy(F.size("vector").alias("size")).count().orderBy(
        F.desc("count"), "size").first()
    usable = usable.where(F.size("vector") == (length["size"] if length else 0)) \
        .groupBy("vec_id").agg(F.min("vector").alias("vector"))
    distinct = stored(usable.groupBy("vector").agg(
        F.min("vec_id").alias("key"), F.count("vec_id").alias("copies"))
        .select("key", "copies", "vector"), "distinct-vectors")
    sample = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS).toArrow()
    cells = fit_cells(_matrix(sample["vector"]) if sample.num_rows else np.zeros((0, 1)),
                      length["count"] if length else 0, cosine)

    links = stored(_links(distinct, cells, cosine), "links")
    ids = usable.join(distinct, "vector").select("vec_id", "key", "copies")
    edges = links.select(F.col("key").alias("a"), F.col("least").alias("b")).union(
        ids.select("vec_id", "key"))
    components = connected_components(edges.where("a != b").distinct())
    numbers = links.groupBy("key").agg(F.sum("links").alias("links"))
    linked = (ids.join(numbers, "key", "left").where("copies > 1 or links > 0")
              .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"))
              .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left"))
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicates among all ``embeddings``."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
