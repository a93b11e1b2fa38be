"""Records with the period in which each was valid, and joins that look up the past."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldenlake.session import stored

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
# Rows of one key that a task joins at most, roughly.
PART_ROWS = 1 << 20


def validity_periods(versions: DataFrame, key: str, since: str, fields: Sequence[str],
                     order: Column) -> DataFrame:
    """``key``, ``fields``, valid_from, valid_to and is_current: the successive states of each key.

    Of versions with the same key and ``since``, the last by ``order`` counts. Versions that
    change nothing extend the period before them. A period includes valid_from and excludes
    valid_to; a null bound is open, and a null ``since`` comes before all others."""
    state = F.struct(*fields)
    last = versions.groupBy(key, since).agg(F.max_by(state, order).alias("_state"))
    by_time = Window.partitionBy(key).orderBy(F.asc_nulls_first(since))
    opened = last.withColumn("_before", F.lag("_state").over(by_time)).where(
        ~F.col("_state").eqNullSafe(F.col("_before")))
    return opened.select(
        key, *[F.col(f"_state.{field}").alias(field) for field in fields],
        F.col(since).alias(VALID_FROM), F.lead(since).over(by_time).alias(VALID_TO),
        F.lead(F.lit(True)).over(by_time).isNull().alias("is_current"))


def join_as_of(events: DataFrame, periods: DataFrame, key: str, time: str, period_key: str,
               fields: Mapping[str, str], part_rows: int = PART_ROWS) -> DataFrame:
    """``events`` with ``fields`` (new name: column of ``periods``) from the period of their key
    that holds their ``time``; null where there is none. Every event is kept as it is.

    The events of a busy key are dealt out to several tasks, each with a copy of the key's
    periods. The list of busy keys is broadcast: it has at most one entry per ``part_rows``
    events."""
    busy = stored(events.groupBy(F.col(key).alias("_busy")).agg(
        F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias("_parts")).where(F.col("_parts") > 1),
        "busy-keys")
    parts = F.coalesce("_parts", F.lit(1))

    def with_parts(rows: DataFrame, own_key: str) -> DataFrame:
        return rows.join(F.broadcast(busy), F.col(own_key) == F.col("_busy"), "left")

    dealt = with_parts(events, key).withColumn("_part", (F.monotonically_increasing_id() % parts).cast("int"))
    copies = with_parts(periods, period_key).select(
        F.col(period_key).alias("_key"), F.col(VALID_FROM).alias("_from"), F.col(VALID_TO).alias("_to"),
        *[F.col(column).alias(name) for name, column in fields.items()],
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("_copy"))
    at = F.col(time)
    held = ((F.col(key) == F.col("_key")) & (F.col("_part") == F.col("_copy")) & at.isNotNull()
            & (F.col("_from").isNull() | (F.col("_from") <= at))
            & (F.col("_to").isNull() | (at < F.col("_to"))))
    return dealt.join(copies, held, "left").select(*events.columns, *fields)
