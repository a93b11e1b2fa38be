"""Grouped, joined and ranked analyses of time-series readings and event logs.

Written for large, skewed inputs: statistics are computed from decomposable partial
aggregates (count, exact sum, min, max) so Spark combines them map-side before any shuffle,
and joins to dimensions happen after aggregation, when the data is one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldenlake.functions.numeric import exact_mean_double, rounded_mean
from goldenlake.functions.time import microseconds


def value_stats(value: str, scale: int = 2) -> list[Column]:
    """avg (rounded half away from zero), min and max of ``value``, nulls skipped."""
    return [
        rounded_mean(F.sum(value), F.count(value), scale).alias("avg_glucose"),
        F.min(value).alias("min_glucose"),
        F.max(value).alias("max_glucose"),
    ]


def group_value_stats(rows: DataFrame, keys: Sequence[str | Column], value: str) -> DataFrame:
    """Per-group mean, minimum and maximum of ``value``. All rows count, nulls are skipped;
    a group whose values are all null gets null statistics."""
    return rows.groupBy(*keys).agg(*value_stats(value))


def partial_sums(rows: DataFrame, key: str, value: str) -> DataFrame:
    """One row per ``key``: rows, non-null values and their exact sum. Re-aggregating these
    gives any coarser count or mean without moving the detail rows."""
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(value).alias("_values"),
        F.sum(value).alias("_sum"),
    )


def joined_group_summary(rows: DataFrame, dimension: DataFrame, key: str, group: str,
                         value: str) -> DataFrame:
    """Rows inner-joined to ``dimension`` on ``key``, summarised per ``group`` attribute.

    ``reading_count`` counts joined rows whose group value is not null (so a null group
    reports 0, like SQL ``COUNT(group)``); ``avg_glucose`` is the rounded mean of non-null
    values. Rows are pre-aggregated per key before the join, so the join moves one row per
    key instead of every reading and a hot key costs nothing extra.
    """
    per_key = partial_sums(rows, key, value)
    joined = per_key.join(dimension.select(key, group), key, "inner")
    return joined.groupBy(group).agg(
        F.sum(F.when(F.col(group).isNotNull(), F.col("_rows")).otherwise(F.lit(0)))
        .cast("bigint").alias("reading_count"),
        rounded_mean(F.sum("_sum"), F.sum("_values")).alias("avg_glucose"),
    )


def rank_desc_nulls_first(rows: DataFrame, groups: Sequence[str], value: str,
                          rank_name: str = "rank") -> DataFrame:
    """SQL ``RANK() OVER (PARTITION BY groups ORDER BY value DESC NULLS FIRST)``.

    The rank of a row is 1 + the number of rows in its group that sort strictly before it.
    Instead of sorting every row inside its group (one task per group, and groups such as
    gender are few and huge), count rows per distinct (group, value), turn the counts into
    ranks with a small window, and join the ranks back. Null groups and null values are
    matched null-safely.
    """
    counts = rows.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*groups).orderBy(F.col(value).desc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranks = counts.select(
        *[F.col(g).alias(f"_r_{g}") for g in groups],
        F.col(value).alias(f"_r_{value}"),
        (F.sum("_n").over(before) - F.col("_n") + F.lit(1)).cast("int").alias(rank_name),
    )
    cond = [rows[c].eqNullSafe(ranks[f"_r_{c}"]) for c in [*groups, value]]
    return rows.join(ranks, cond, "inner").drop(*[f"_r_{c}" for c in [*groups, value]])


def top_k_by(rows: DataFrame, order: Sequence[Column], k: int,
             position: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` (planned as a top-k, no full sort), numbered
    1..k. Numbering runs on the k kept rows only."""
    top = rows.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(position),
                      "*")


def readings_around(events: DataFrame, readings: DataFrame, key: str, event_time: str,
                    reading_time: str, value: str, before: Decimal | int,
                    after: Decimal | int) -> DataFrame:
    """Every distinct (key, event_time) of ``events`` with each reading of that key from ``before``
    seconds earlier on until less than ``after`` seconds later: its time ``_rt`` and non-null value
    ``_v``.

    An equi-join on key and time bucket: buckets are as wide as the window, so an event looks
    into two of them, and a group holds one bucket of one key's readings, however skewed the
    keys are. Times are whole microseconds."""
    start, end = -int(before * 1_000_000), int(after * 1_000_000)
    width = end - start
    probes = (events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull())
              .select(key, event_time).distinct().withColumn("_at", microseconds(event_time)))
    first = F.col("_at") + start
    probes = probes.withColumn("_bucket", F.explode(F.array(
        first - F.pmod(first, F.lit(width)), first - F.pmod(first, F.lit(width)) + width)))
    hits = (readings.where(F.col(value).isNotNull() & F.col(reading_time).isNotNull())
            .select(F.col(key), F.col(reading_time).alias("_rt"), F.col(value).alias("_v"))
            .withColumn("_then", microseconds("_rt"))
            .withColumn("_bucket", F.col("_then") - F.pmod("_then", F.lit(width))))
    apart = F.col("_then") - F.col("_at")
    return probes.join(hits, [key, "_bucket"], "inner").where((apart >= start) & (apart < end))


def events_window_stats(events: DataFrame, readings: DataFrame, key: str, event_time: str,
                        reading_time: str, value: str, window_seconds: Decimal | int) -> DataFrame:
    """For each event row: readings of the same key with non-null value in
    ``[event_time, event_time + window)``, their count, maximum and mean. Statistics are
    computed once per distinct (key, time) and joined back to every event row, repeats included.
    """
    matched = readings_around(events, readings, key, event_time, reading_time, value,
                              Decimal(0), window_seconds)
    stats = matched.groupBy(key, event_time).agg(
        F.count(F.lit(1)).alias("_readings"),
        F.max("_v").alias("peak_glucose"),
        F.sum("_v").alias("_sum"),
    )
    out = events.join(stats, [key, event_time], "left")
    return out.select(
        *events.columns,
        F.coalesce(F.col("_readings"), F.lit(0)).cast("bigint").alias("readings"),
        F.col("peak_glucose"),
        exact_mean_double(F.col("_sum"), F.col("_readings")).alias("mean_glucose"),
    )


def earliest_upload(readings: DataFrame, keys: Sequence[str], uploaded: str, value: str,
                    tiebreak: str) -> DataFrame:
    """One row per ``keys``: the row uploaded first; ties go to the larger value (null
    lowest), then the smaller ``tiebreak``. Exact repeats collapse.

    A ``min_by`` aggregate rather than a ranking window: Spark combines it map-side, so a
    key sent many times is reduced before the shuffle and nothing is sorted.
    """
    others = [c for c in readings.columns if c not in keys]
    order = F.struct(F.col(uploaded), F.col(value).isNull(), -F.col(value), F.col(tiebreak))
    best = readings.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in others]), order).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others])
