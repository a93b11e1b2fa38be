"""Episodes in time series: longest runs of readings that meet a condition, and longest gaps.

Both work day by day, so no task sorts all readings of a key, and then put the days together."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _seconds(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000)


def episodes(readings: DataFrame, key: str, time: str, value: str, meets: Column,
             gap: dt.timedelta) -> DataFrame:
    """``key``, started_at, ended_at, readings and lowest for every longest series of successive
    readings of a key that all meet ``meets`` and follow each other within ``gap`` (less than a
    day). Times must be distinct per key and no value null.

    Only series that touch the first or last reading of a day, at most two a day, can go on in
    another one."""
    close = F.lit(gap.total_seconds())
    day = Window.partitionBy(key, "_day").orderBy(time)
    rows = readings.select(key, time, value, F.to_date(time).alias("_day"), meets.alias("_meets")).withColumns({
        "_first": F.row_number().over(day) == 1, "_last": F.lead(time).over(day).isNull(),
        "_opens": F.coalesce(~F.lag("_meets").over(day) | (_seconds(F.lag(time).over(day), F.col(time)) > close),
                             F.lit(True))})
    number = F.sum(F.col("_opens").cast("int")).over(day)
    series = rows.withColumn("_series", number).where("_meets").groupBy(key, "_day", "_series").agg(
        F.min(time).alias("started_at"), F.max(time).alias("ended_at"),
        F.count(F.lit(1)).alias("readings"), F.min(value).alias("lowest"),
        F.max("_first").alias("_first"), F.max("_last").alias("_last"))
    found = [key, "started_at", "ended_at", "readings", "lowest"]

    edge = F.col("_first") | F.col("_last")
    by_time = Window.partitionBy(key).orderBy("started_at")
    follows = (F.col("_first") & F.lag("_last").over(by_time)
               & (_seconds(F.lag("ended_at").over(by_time), F.col("started_at")) <= close))
    joined = (series.where(edge)
              .withColumn("_opens", (~F.coalesce(follows, F.lit(False))).cast("int"))
              .withColumn("_episode", F.sum("_opens").over(by_time)).groupBy(key, "_episode").agg(
                  F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                  F.sum("readings").alias("readings"), F.min("lowest").alias("lowest")))
    return series.where(~edge).select(*found).unionByName(joined.select(*found))


def longest_gaps(readings: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """``keys`` and ``longest_gap``, the most seconds between successive readings of a group; null
    for a single reading."""
    day = Window.partitionBy(*keys, "_day").orderBy(time)
    within = readings.select(*keys, time, F.to_date(time).alias("_day")).withColumn(
        "_gap", _seconds(F.lag(time).over(day), F.col(time)))
    days = within.groupBy(*keys, "_day").agg(F.min(time).alias("_start"), F.max(time).alias("_end"),
                                             F.max("_gap").alias("_gap"))
    before = F.lag("_end").over(Window.partitionBy(*keys).orderBy("_day"))
    return days.withColumn("_night", _seconds(before, F.col("_start"))).groupBy(*keys).agg(
        F.max(F.greatest("_gap", "_night")).alias("longest_gap"))
