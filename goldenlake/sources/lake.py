"""Versioned lake tables ("snapshot tables") on plain Parquet.

Layout under a table folder::

    version=0/ version=1/ ...   the rows that each version wrote, each with its own schema
    _versions/version=N/        one commit row per version: snapshot_ts, operation, row_count, parts

Every write is a new version; older versions stay readable as written. A version holds the rows
of its ``parts``: only its own if it replaced the table, also those of earlier ones if it
appended. It becomes visible only after its data is complete and its commit row is written, so a
writer that dies half-way leaves an invisible folder that the next write of the same version
replaces: rerunning is always safe. Writers are assumed to be one at a time.

Versions of several tables can be committed at once. Their commit rows then name a record in the
folder that holds the tables, and count only when that record, written last, exists.

Readers see the table's own columns. Tables landed from raw files may also carry the rows'
landing position (``_source_file``, ``_source_row``), which lets later versions refer to
"the first rows of the source" exactly; it is hidden unless asked for.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from goldenlake.sources.tables import POSITION_COLS, read_if_exists

COMMITS = "_versions"
_COMMIT_SCHEMA = StructType([
    StructField("snapshot_ts", TimestampNTZType()),
    StructField("operation", StringType()),
    StructField("row_count", LongType()),
    StructField("parts", ArrayType(LongType())),
    StructField("record", StringType()),
    StructField("depth", IntegerType()),
])
_RECORD_SCHEMA = StructType([StructField("tables", LongType())])

CREATE = "CREATE"
OVERWRITE = "OVERWRITE"
ADD_COLUMNS = "ADD COLUMNS"
APPEND = "APPEND"


class TableExistsError(RuntimeError):
    pass


class SchemaMismatchError(ValueError):
    pass


def _version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/version={version}"


def _record_path(root: str, record: str) -> str:
    return f"{root.rstrip('/')}/_commits/{record}"


def _write_record(spark: SparkSession, root: str, record: str, tables: int) -> None:
    spark.createDataFrame([(tables,)], _RECORD_SCHEMA).coalesce(1).write.parquet(
        _record_path(root, record))


def commits(spark: SparkSession, path: str) -> DataFrame | None:
    """The commit rows (version, snapshot_ts, operation, row_count, parts), or None if no table.
    Only the newest version can lack its record, as the next one would have replaced it."""
    path = path.rstrip("/")
    schema = StructType([*_COMMIT_SCHEMA.fields, StructField("version", LongType())])
    log = read_if_exists(spark, f"{path}/{COMMITS}", schema)
    newest = None if log is None else log.orderBy(F.desc("version")).first()
    if newest is None:
        return None
    if newest["record"]:
        root = path.rsplit("/", newest["depth"])[0]
        record = read_if_exists(spark, _record_path(root, newest["record"]), _RECORD_SCHEMA)
        if record is None or record.isEmpty():
            log = log.where(F.col("version") < newest["version"]) if newest["version"] else None
    return log


def current_version(spark: SparkSession, path: str) -> int | None:
    log = commits(spark, path)
    if log is None:
        return None
    return log.agg(F.max("version")).first()[0]


def is_plain_table(spark: SparkSession, path: str) -> bool:
    """Whether Parquet files without versions lie at ``path``."""
    found = read_if_exists(spark, path, StructType([StructField("version", LongType())]))
    return found is not None and not found.where(F.col("version").isNull()).isEmpty()


def _user_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in POSITION_COLS]


def read_version(spark: SparkSession, path: str, version: int,
                 with_position: bool = False) -> DataFrame:
    """The rows and schema of ``version``; an error if that version was never committed."""
    log = commits(spark, path)
    found = None if log is None else log.where(F.col("version") == version).first()
    if found is None:
        raise ValueError(f"table {path} has no version {version}")
    parts = found["parts"] or [version]
    df = spark.read.parquet(*[_version_path(path, part) for part in parts])
    return df if with_position else df.select(*_user_columns(df))


def read_latest(spark: SparkSession, path: str, with_position: bool = False) -> DataFrame:
    version = current_version(spark, path)
    if version is None:
        raise ValueError(f"no table at {path}")
    return read_version(spark, path, version, with_position)


def version_at(spark: SparkSession, path: str, timestamp: str | dt.datetime) -> int:
    """The newest version whose snapshot_ts is at or before ``timestamp``."""
    log = commits(spark, path)
    ts = F.lit(str(timestamp)).cast("timestamp_ntz")
    version = None if log is None else \
        log.where(F.col("snapshot_ts") <= ts).agg(F.max("version")).first()[0]
    if version is None:
        raise ValueError(f"table {path} has no version at or before {timestamp}")
    return int(version)


def read_as_of(spark: SparkSession, path: str, timestamp: str | dt.datetime,
               with_position: bool = False) -> DataFrame:
    return read_version(spark, path, version_at(spark, path, timestamp), with_position)


def history(spark: SparkSession, path: str, n: int | None = None) -> DataFrame:
    """version, snapshot_ts, operation, row_count; newest first, the ``n`` newest if given."""
    log = commits(spark, path)
    if log is None:
        raise ValueError(f"no table at {path}")
    out = log.select("version", "snapshot_ts", "operation", "row_count") \
        .orderBy(F.desc("version"))
    return out.limit(n) if n is not None else out


def describe(spark: SparkSession, path: str) -> DataFrame:
    """current_version, column_name, 1-based position and Spark simple type of each column
    of the newest version."""
    version = current_version(spark, path)
    if version is None:
        raise ValueError(f"no table at {path}")
    schema = read_version(spark, path, version).schema
    rows = [(version, f.name, i + 1, f.dataType.simpleString())
            for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(
        rows, "current_version bigint, column_name string, position int, data_type string")


def _check_schema(new: DataFrame, old: DataFrame, allow_new_columns: bool) -> DataFrame:
    old_fields = {f.name: f.dataType for f in old.schema.fields}
    new_fields = {f.name: f.dataType for f in new.schema.fields}
    for name, dtype in old_fields.items():
        if name in POSITION_COLS:
            continue
        if name not in new_fields:
            raise SchemaMismatchError(f"column {name} is missing from the new version")
        if new_fields[name].simpleString() != dtype.simpleString():
            raise SchemaMismatchError(
                f"column {name} changes type from {dtype.simpleString()} to "
                f"{new_fields[name].simpleString()}")
    added = [n for n in new.columns if n not in old_fields]
    visible_added = [n for n in added if n not in POSITION_COLS]
    if visible_added and not allow_new_columns:
        raise SchemaMismatchError(f"new columns {visible_added} need allow_new_columns")
    kept = [n for n in old.columns if n in new_fields]
    return new.select(*kept, *added)


def write_version(df: DataFrame, path: str, snapshot_ts: str | dt.datetime,
                  operation: str | None = None, create: bool = False,
                  allow_new_columns: bool = False) -> int:
    """Write ``df`` as the next version of the table at ``path`` and return its number.

    ``create=True`` writes version 0 and fails, changing nothing, if the table exists.
    Otherwise the table must exist; the schema must match the current version, except that
    ``allow_new_columns`` accepts added columns (existing ones keep name and type). Rows are
    counted while they are written and the count is stored in the commit row."""
    staged = stage_version(df, path, snapshot_ts, operation, create, allow_new_columns)
    commit(df.sparkSession, [staged])
    return staged.version


@dataclass(frozen=True)
class Staged:
    """A version whose rows are written, but which nobody sees before it is committed."""

    path: str
    version: int
    snapshot_ts: dt.datetime
    operation: str
    written: int
    row_count: int
    parts: list[int]


def commit(spark: SparkSession, staged: Sequence[Staged], root: str | None = None) -> None:
    """Make all ``staged`` versions visible at the same moment. Several ones need ``root``, the
    folder that holds their tables."""
    record = uuid.uuid4().hex if len(staged) > 1 else None
    for table in staged:
        depth = None if record is None else \
            table.path[len(root.rstrip("/")):].strip("/").count("/") + 1
        row = (table.snapshot_ts, table.operation, table.row_count, table.parts, record, depth)
        spark.createDataFrame([row], _COMMIT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{table.path}/{COMMITS}/version={table.version}")
    if record:
        _write_record(spark, root, record, len(staged))


def stage_version(df: DataFrame, path: str, snapshot_ts: str | dt.datetime,
                  operation: str | None = None, create: bool = False,
                  allow_new_columns: bool = False, append: bool = False) -> Staged:
    """Like ``write_version``, but the version stays invisible until it is given to ``commit``,
    so that several tables can be written first and committed together. With ``append``, it
    holds the rows of ``df`` besides those of the current version, which aren't written again."""
    spark, path = df.sparkSession, path.rstrip("/")
    log = commits(spark, path)
    last = None if log is None else log.orderBy(F.desc("version")).first()
    current = None if last is None else last["version"]
    if create:
        if current is not None:
            raise TableExistsError(f"table {path} already exists")
        version, operation = 0, operation or CREATE
    else:
        if current is None:
            raise ValueError(f"no table at {path}")
        previous = spark.read.parquet(_version_path(path, current))
        df = _check_schema(df, previous, allow_new_columns)
        version = current + 1
        operation = operation or (APPEND if append else ADD_COLUMNS if allow_new_columns
                                  else OVERWRITE)
    obs = Observation(f"snapshot_v{version}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")) \
        .write.mode("overwrite").parquet(_version_path(path, version))
    rows = int(obs.get["rows"])
    ts = snapshot_ts if isinstance(snapshot_ts, dt.datetime) \
        else dt.datetime.fromisoformat(str(snapshot_ts))
    if append and current is not None:
        return Staged(path, version, ts, operation, rows, last["row_count"] + rows,
                      [*(last["parts"] or [current]), version])
    return Staged(path, version, ts, operation, rows, rows, [version])


def mark_first_rows(df: DataFrame, n: int, flag: str) -> DataFrame:
    """Set ``flag`` true on the ``n`` rows that came first in the landed source (by their
    landing position), leaving every other row and column unchanged. The n positions are
    found with a top-n (no full sort) and broadcast; their size is n by construction."""
    first = (df.select(*POSITION_COLS).orderBy(*POSITION_COLS).limit(n)
             .withColumn("_first", F.lit(True)))
    out = df.join(F.broadcast(first), list(POSITION_COLS), "left")
    return out.withColumn(flag, F.when(F.col("_first"), F.lit(True))
                          .otherwise(F.col(flag))).select(*df.columns)
