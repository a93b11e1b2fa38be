"""Keyed upserts (MERGE) into a Parquet table that survive a stop at any point.

The table is split into hash buckets of the key. Applying a batch of changes reads only the
buckets that it touches, keeps the preferred row per key among the stored and incoming rows, and
writes these buckets anew beside the old files::

    data/batch=N/_bucket=B/   the rows of bucket B as of batch N
    _commits/batch=N/         the buckets that batch N replaced, and the number of buckets

A batch counts once its commit is written, so a run that stops before has changed nothing and
can be repeated. The number of buckets is fixed by the first batch. Because the preferred row is
a function of the rows alone, applying the same changes again leaves the table unchanged. Files
of replaced buckets stay for readers that began earlier, but are never read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from goldenlake.sources.tables import read_if_exists

BUCKET = "_bucket"
_COMMIT = StructType([StructField("bucket", IntegerType()), StructField("buckets", IntegerType()),
                      StructField("batch", LongType())])


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _commits(spark: SparkSession, path: str) -> DataFrame | None:
    return read_if_exists(spark, f"{path}/_commits", _COMMIT)


def _state(spark: SparkSession, path: str) -> tuple[int, int | None]:
    """(next batch, recorded number of buckets or None for a table without commits)."""
    log = _commits(spark, path)
    last = log.agg(F.max("batch"), F.max("buckets")).first() if log is not None else (None, None)
    return (0 if last[0] is None else last[0] + 1), last[1]


def bucket_count(spark: SparkSession, path: str) -> int | None:
    """The number of buckets of the table at ``path``, None if there is no table."""
    return _state(spark, path)[1]


def read_merged(spark: SparkSession, path: str, among: Sequence[int] | None = None) -> DataFrame | None:
    """The current rows with their bucket, of all buckets or those ``among`` the given ones. None if
    there are no such buckets. Only the newest folder of each bucket is read; the driver gets one
    row per bucket."""
    log = _commits(spark, path)
    if log is None:
        return None
    wanted = log if among is None else log.where(F.col("bucket").isin(list(among)))
    newest = wanted.groupBy("bucket").agg(F.max("batch").alias("batch")).collect()
    folders = [f"{path}/data/batch={row['batch']}/{BUCKET}={row['bucket']}" for row in newest]
    return spark.read.option("basePath", f"{path}/data").parquet(*folders).drop("batch") if folders else None


def merge_into(changes: DataFrame, path: str, keys: Sequence[str], prefer: Column,
               buckets: int = 64, largest: bool = True,
               bucket_keys: Sequence[str] | None = None) -> None:
    """Upsert ``changes`` into the table at ``path`` by ``keys``.

    For each key the stored and incoming rows compete and the row with the largest
    ``prefer`` value (smallest if ``largest`` is False) is kept; new keys are inserted.
    ``prefer`` must be computed from the row's own columns so the outcome does not depend
    on the order changes arrive in. Rows with a null key are ignored. ``buckets`` counts only
    for a new table. ``bucket_keys`` (a subset of ``keys``, default all) decides the bucket, so
    rows sharing them, e.g. all readings of one patient, can be read back from one bucket.
    """
    spark, columns = changes.sparkSession, changes.columns
    batch, recorded = _state(spark, path)
    buckets = recorded or buckets
    pick = F.max_by if largest else F.min_by
    candidates = changes.dropna(subset=list(keys)).withColumn(
        BUCKET, bucket_of(bucket_keys or keys, buckets))
    if recorded:
        touched = [row[BUCKET] for row in candidates.select(BUCKET).distinct().collect()]
        before = read_merged(spark, path, touched)
        if before is not None:
            candidates = before.select(*columns, BUCKET).unionByName(candidates)
    others = [c for c in columns if c not in keys]
    best = (candidates.groupBy(BUCKET, *keys)
            .agg(pick(F.struct(*[F.col(c) for c in others]), prefer).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others], BUCKET))
    written = f"{path}/data/batch={batch}"
    best.select(*columns, BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(written)
    (spark.read.schema(best.schema).parquet(written)
     .select(F.col(BUCKET).alias("bucket"), F.lit(buckets).alias("buckets")).distinct()
     .coalesce(1).write.mode("overwrite").parquet(f"{path}/_commits/batch={batch}"))


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = read_merged(spark, path)
    if df is None:
        raise ValueError(f"no table at {path}")
    return df.select(*(columns or [c for c in df.columns if c != BUCKET]))
