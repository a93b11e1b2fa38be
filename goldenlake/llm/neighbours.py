"""Nearest neighbours by cross-polytope hashing with multiprobe tables and exact reranking.

A table turns every vector by three rounds of random signs and a fast Hadamard transform, which
is close to a random rotation, and files it under the signed axis nearest to it. A query looks
into the cells of its nearest axes in every table, and all vectors found there are compared
exactly. How many cells are enough is measured on a bounded sample by brute force.

Equal vectors are searched once: of each, the smallest ids are all that can appear in a result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldenlake.session import stored
from goldenlake.sources.tables import read_table

TABLES = 4
NEAREST = 10
SAMPLE_ROWS = 4096
SAMPLE_QUERIES = 256
RECALL = 0.97
BLOCK_ROWS = 8192


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-rotation number ``table`` of each row, padded with zeros to a power of two."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    x = np.zeros((len(vectors), size), np.float32)
    x[:, :vectors.shape[1]] = vectors
    for signs in np.random.default_rng(table + 1).choice((-1, 1), (3, size)).astype(np.float32):
        x *= signs
        half = 1
        while half < size:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]),
                         axis=2).reshape(len(x), size)
            half *= 2
        x /= np.float32(np.sqrt(size))
    return x


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each row, nearest first."""
    x = rotated(vectors, table)
    return np.argsort(np.hstack((-x, x)), axis=1, kind="stable")[:, :probes]


def _matrix(column) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) \
        if len(column) else np.zeros((0, 1), np.float32)


def _distances(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    q, r = queries.astype(float), rows.astype(float)
    return (q * q).sum(1)[:, None] + (r * r).sum(1) - 2 * q @ r.T


def enough_probes(sample: np.ndarray, recall: float = RECALL) -> int:
    """The number of cells per table that finds ``recall`` of the nearest neighbours in
    ``sample``, counting for each neighbour the table that comes to it first."""
    queries = sample[:SAMPLE_QUERIES]
    near = np.argsort(_distances(queries, sample), axis=1)[:, 1:NEAREST + 1]
    first = np.full(near.shape, np.iinfo(np.int64).max)
    for table in range(TABLES):
        place = np.argsort(nearest_axes(queries, table, None), axis=1)
        cell = nearest_axes(sample, table, 1)[:, 0]
        first = np.minimum(first, np.take_along_axis(place, cell[near], axis=1))
    return int(np.quantile(first, recall, method="higher")) + 1 if first.size else 1


def _filed(probes: int):
    """Rows (key, vector) under each of their ``probes`` nearest cells in every table."""
    def file(batches):
        for batch in batches:
            vectors = _matrix(batch.column("vector"))
            for table in range(TABLES if batch.num_rows else 0):
                cells = nearest_axes(vectors, table, probes)
                rows = np.repeat(np.arange(len(cells)), cells.shape[1])
                for part in np.array_split(np.arange(len(rows)), max(1, len(rows) // 8192)):
                    taken = batch.take(pa.array(rows[part]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cells.ravel()[part] + (table << 32)), *taken.columns],
                        ["cell", "key", "vector"])
    return file


def _compared(asked: pa.Table, filed: pa.Table) -> pa.Table:
    """The nearest of ``filed`` to each of ``asked``, with exact distances. A margin over the
    fast formula's rounding keeps every candidate for the last places."""
    found = []
    if asked.num_rows and filed.num_rows:
        rows, keys = _matrix(filed["vector"]), filed["key"].to_numpy()
        queries, names = _matrix(asked["vector"]), asked["key"].to_numpy()
        for part in np.array_split(np.arange(len(queries)), len(queries) // 128 + 1):
            apart = _distances(queries[part], rows)
            last = min(NEAREST, len(rows) - 1)
            margin = 1e-9 * (1 + np.abs(apart).max(axis=1, keepdims=True))
            edge = np.partition(apart, last, axis=1)[:, last:last + 1] + margin
            q, r = np.nonzero(apart <= edge)
            exact = np.sqrt(((queries[part][q].astype(float) - rows[r]) ** 2).sum(axis=1))
            order = np.lexsort((keys[r], exact, q))
            q, r, exact = q[order], r[order], exact[order]
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            best = rank <= NEAREST
            found.append((names[part][q[best]], keys[r[best]], exact[best]))
    parts = [np.concatenate(x) for x in zip(*found)] if found else [
        np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(parts, names=["query", "key", "score"])


def _best(found: DataFrame, by: str, order: str, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(by).orderBy("score", order))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def _search(asked: DataFrame, filed: DataFrame, parts: int) -> DataFrame:
    """Compare cell by cell. Full cells are split into blocks of rows, and the queries into
    ``parts``, so no task gets more than a block of each."""
    blocks = (filed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
              .select("cell", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")))
    rows = filed.join(blocks, "cell").withColumn(
        "block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    queries = asked.join(blocks.select("cell", F.col("blocks").alias("held")), "cell").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("held") - 1))).withColumn(
        "part", F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int"))
    by = ["cell", "block", "part"]
    return (queries.groupBy(*by).cogroup(rows.groupBy(*by))
            .applyInArrow(_compared, "query long, key long, score double").distinct())


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The 10 nearest rows of ``vectors`` to each row of ``queries``, which are among them, by
    Euclidean distance: query_id, rank, vec_id, score; ties go to the smaller id, and a query
    never finds itself.

    Vectors that are null, all zero, of another length than most, or hold null or non-finite
    components take no part; nor do null ids. With fewer candidates than 10, all are returned.
    Repeated ids count as one row if their vectors are equal."""
    def usable(df):
        vector = F.col(vector_col).cast("array<float>")
        return df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(
            F.col("id").isNotNull() & F.exists("vector", lambda v: v != 0)
            & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v)
                       & (F.abs(v) < float("inf"))))

    rows, queries = usable(vectors), usable(queries)
    length = rows.groupBy(F.size("vector").alias("size")).count().orderBy(
        F.desc("count"), "size").first()
    same = F.size("vector") == (length["size"] if length else 0)
    alike = Window.partitionBy("vector").orderBy("id")
    distinct = stored(
        rows.where(same).distinct().withColumn("place", F.row_number().over(alike))
        .where(F.col("place") <= NEAREST + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .select(F.col("ids")[0].alias("key"), "vector", "ids"), "distinct-vectors")
    queries = stored(queries.where(same).distinct().join(distinct.select("key", "vector"), "vector")
                     .select("id", "key"), "queries")
    sample = distinct.select("vector").orderBy(F.xxhash64("key"), "key").limit(SAMPLE_ROWS)
    probes = enough_probes(_matrix(sample.toArrow()["vector"]))

    plain = distinct.select("key", "vector")
    asked = plain.join(queries.select("key").distinct(), "key", "left_semi")
    schema = "cell long, key long, vector array<float>"
    filed = stored(plain.mapInArrow(_filed(1), schema), "filed-vectors")
    parts = queries.count() // BLOCK_ROWS + 1
    found = stored(_search(asked.mapInArrow(_filed(probes), schema), filed, parts), "found")
    ids = distinct.select("key", "ids")

    def expanded(found):
        near = _best(found, "query", "key", NEAREST + 1).drop("rank")
        return near.join(ids, "key").select("query", F.explode("ids").alias("vec_id"), "score")

    # Too few in the cells that were probed: look into every cell of the first table.
    full = expanded(found).groupBy("query").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") > NEAREST)
    short = asked.join(full, F.col("key") == F.col("query"), "left_anti")
    axes = 2 << max(0, (length["size"] if length else 1) - 1).bit_length()
    every = F.sequence(F.lit(0).cast("long"), F.lit(axes - 1).cast("long"))
    everywhere = short.select(F.explode(every).alias("cell"), "key", "vector")
    rest = _search(everywhere, filed.where(F.col("cell") < axes), parts)
    near = expanded(found.join(full, "query", "left_semi").unionByName(rest))
    near = _best(near, "query", "vec_id", NEAREST + 1).drop("rank")
    results = queries.join(near, F.col("key") == F.col("query")).where(F.col("id") != F.col("vec_id"))
    return _best(results, "id", "vec_id", NEAREST).select(
        F.col("id").alias("query_id"), "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest ``embeddings`` to each one whose id is divisible by 100."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
