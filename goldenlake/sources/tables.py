"""Reading the raw input tables from a folder of Parquet files.

Several jobs need the *stored order* of rows ("the first record", "the later row"). A
DataFrame has no order, so the order is captured at the scan as two plain columns taken
from the file-source metadata: the file path and the row's position inside that file.
Ordering by ``(_source_file, _source_row)`` reproduces "file name, then row position".
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SOURCE_FILE = "_source_file"
SOURCE_ROW = "_source_row"
POSITION_COLS = (SOURCE_FILE, SOURCE_ROW)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               with_position: bool = False) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; optionally add its stored-order columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return with_stored_position(df) if with_position else df


def read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None
                   ) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is nothing. Any other error is raised,
    so a table that can't be read is never taken for a missing one."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def with_stored_position(df: DataFrame) -> DataFrame:
    """Add ``_source_file`` and ``_source_row`` from the scan's metadata column.

    Must be applied directly on a file scan, before any other transformation.
    """
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        F.col("_metadata.row_index").alias(SOURCE_ROW),
    )


def with_source_index(df: DataFrame) -> DataFrame:
    """Add ``source_index``, each row's position from 0 over all files of a table that was read with
    its stored positions. Files are counted, and only their numbers of rows are put in order."""
    files = df.groupBy(F.col(SOURCE_FILE).alias("_file")).agg((F.max(SOURCE_ROW) + 1).alias("_rows"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return df.join(starts, F.col(SOURCE_FILE) == F.col("_file")).withColumn(
        "source_index", F.col("_start") + F.col(SOURCE_ROW)).drop("_file", "_start")


def position(df: DataFrame | None = None) -> Column:
    """The stored-order key as one comparable struct."""
    return F.struct(F.col(SOURCE_FILE), F.col(SOURCE_ROW))


def drop_position(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in POSITION_COLS if c in df.columns])
