"""Data-quality operators: key integrity, row-level rules, retention, repeated rows.

Reference sets (valid codes, master ids) are always DataFrames joined to the facts, never
lists collected to the driver. Each set is made distinct first so every join keeps the
fact rows' multiplicity; Spark picks a broadcast when the set is small (checked at run
time by adaptive execution) and a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldenlake.functions.time import ntz_literal


def used_keys(facts: DataFrame, roles: Mapping[str, str], key_name: str) -> DataFrame:
    """Distinct non-null values of several foreign-key columns, with a flag per role.

    ``roles`` maps a flag name to its column, e.g. {"as_pickup": "PULocationID"}. One scan,
    one aggregation (combined map-side)."""
    flags = list(roles)
    exploded = facts.select(F.explode(F.array(*[
        F.struct(F.col(col).cast("bigint").alias(key_name),
                 *[F.lit(f == flag).alias(f) for f in flags])
        for flag, col in roles.items()])).alias("_u")).select("_u.*")
    return (exploded.where(F.col(key_name).isNotNull())
            .groupBy(key_name).agg(*[F.max(f).alias(f) for f in flags]))


def distinct_key_counts(used: DataFrame, flags: Sequence[str],
                        names: Sequence[str], total_name: str) -> DataFrame:
    """Count keys per role flag and overall from ``used_keys`` output."""
    return used.agg(*[F.count_if(F.col(f)).alias(n) for f, n in zip(flags, names)],
                    F.count(F.lit(1)).alias(total_name))


def integrity_counts(used: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """used / master / orphan / unused key counts in one full outer join of two distinct
    key sets; ``passed`` when no used key is missing from the master."""
    u = used.select(F.col(key).alias("_u")).where(F.col("_u").isNotNull()).distinct()
    m = master.select(F.col(key).alias("_m")).where(F.col("_m").isNotNull()).distinct()
    joined = u.join(m, F.col("_u") == F.col("_m"), "full_outer")
    return joined.agg(
        F.count("_u").alias("used_ids"),
        F.count("_m").alias("master_ids"),
        F.count_if(F.col("_m").isNull()).alias("orphan_ids"),
        F.count_if(F.col("_u").isNull()).alias("unused_ids"),
    ).withColumn("passed", F.col("orphan_ids") == 0)


def repeated_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Each distinct row (all columns, nulls equal) occurring twice or more, with its count."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def flag_membership(facts: DataFrame, column: str, keys: DataFrame, key: str,
                    flag: str) -> DataFrame:
    """Add boolean ``flag``: ``column`` is not null and equals some ``key`` of ``keys``."""
    members = keys.select(F.col(key).alias(f"_k_{flag}")).where(
        F.col(f"_k_{flag}").isNotNull()).distinct().withColumn(f"_hit_{flag}", F.lit(True))
    out = facts.join(members, facts[column] == members[f"_k_{flag}"], "left")
    return out.withColumn(flag, F.coalesce(F.col(f"_hit_{flag}"), F.lit(False))) \
        .drop(f"_k_{flag}", f"_hit_{flag}")


def decided(check: Column) -> Column:
    """A rule that cannot be decided because of a null fails."""
    return F.coalesce(check, F.lit(False))


def failed_rules(flags: Mapping[str, str]) -> Column:
    """Array of rule names whose flag is false, in the order of ``flags`` (name -> flag)."""
    return F.array_compact(F.array(*[F.when(~F.col(f), F.lit(name))
                                     for name, f in flags.items()]))


def rule_report(flagged: DataFrame, flags: Mapping[str, str]) -> DataFrame:
    """One row per rule: rows checked and rows failing. A single aggregation pass."""
    counts = flagged.agg(F.count(F.lit(1)).alias("_checked"),
                         *[F.count_if(~F.col(f)).alias(f"_f_{name}")
                           for name, f in flags.items()])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col("_checked").alias("checked"),
                 F.col(f"_f_{name}").alias("failed"))
        for name in flags])).alias("_r")).select("_r.*")


def rekey(facts: DataFrame, columns: Sequence[str], mapping: DataFrame, source: str,
          target: str) -> DataFrame:
    """Replace each of ``columns`` by ``mapping``'s ``target`` for its ``source`` value;
    values absent from the mapping, and nulls, stay as they are. Column order is kept."""
    out = facts
    for col in columns:
        m = mapping.select(F.col(source).alias(f"_s_{col}"), F.col(target).alias(f"_t_{col}"))
        out = (out.join(m, out[col] == m[f"_s_{col}"], "left")
               .withColumn(col, F.coalesce(F.col(f"_t_{col}"), F.col(col)).cast(
                   facts.schema[col].dataType))
               .drop(f"_s_{col}", f"_t_{col}"))
    return out.select(*facts.columns)


def expire_rows(df: DataFrame, ts: str, as_of: str, retention_seconds: Decimal | int) -> DataFrame:
    """Keep rows whose ``ts`` is at or after ``as_of - retention`` or is null."""
    cutoff = ntz_literal(as_of) - F.make_dt_interval(
        secs=F.lit(retention_seconds).cast("decimal(18,6)"))
    return df.where(F.col(ts).isNull() | (F.col(ts) >= cutoff))


def expire_columns(df: DataFrame, ts: str, as_of: str, months: int,
                   columns: Sequence[str]) -> DataFrame:
    """Null ``columns`` on rows whose ``ts`` is before ``as_of`` minus ``months`` calendar
    months; rows with null ``ts`` are not expired. Other columns are untouched."""
    cutoff = ntz_literal(as_of) - F.make_ym_interval(F.lit(0), F.lit(months))
    expired = F.coalesce(F.col(ts) < cutoff, F.lit(False))
    return df.withColumns({c: F.when(~expired, F.col(c)).cast(df.schema[c].dataType)
                           for c in columns})
