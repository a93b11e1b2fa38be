"""Profiling: column types and fill counts, value frequencies, code lists, dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, 1-based position, Spark simple type,
    non-null count and the table's row count. One aggregation pass over the table; the
    names and types come from the schema."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}")
                      for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                              F.lit(i + 1).alias("position"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"_c{i}").alias("non_null"))
                     for i, f in enumerate(fields)])
    return counts.select(F.lit(table_name).alias("table_name"), F.col("_rows"),
                         F.explode(rows).alias("_p")).select(
        "table_name", "_p.column_name", "_p.position", "_p.data_type", "_p.non_null",
        F.col("_rows").alias("row_count"))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        p = column_profile(df, name)
        out = p if out is None else out.unionByName(p)
    return out


def value_counts(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Rows per non-null value of ``col``, most frequent first."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.desc(count_name), F.asc(col)))


def observed_codes(df: DataFrame, columns: Sequence[str], keep_null: Sequence[str],
                   name_col: str = "column_name", code_col: str = "code") -> DataFrame:
    """Distinct (column name, code) over several code columns in one scan. Null codes are
    listed only for the columns in ``keep_null``."""
    exploded = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(c).cast("bigint").alias(code_col))
        for c in columns])).alias("_c")).select("_c.*")
    keep = F.col(code_col).isNotNull() | F.col(name_col).isin(list(keep_null))
    return exploded.where(keep).distinct()


def dimension_values(df: DataFrame, dims: Mapping[str, str]) -> DataFrame:
    """Distinct non-null values per dimension: (dimension, value) rows. One scan."""
    exploded = df.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(col).cast("string").alias("value"))
        for name, col in dims.items()])).alias("_d")).select("_d.*")
    return exploded.where(F.col("value").isNotNull()).distinct()
