"""Timestamp helpers for TIMESTAMP_NTZ data (local wall-clock time without a zone)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"


def ntz_literal(value: str | dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal. Built from text so Catalyst folds it and pushes the
    comparison down to the Parquet scan (a Python datetime literal would be a zoned
    TIMESTAMP and force a cast of the column)."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def microseconds(col: Column | str) -> Column:
    """Whole microseconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ, independent of any zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), c)


def to_seconds(value: int | float | dt.timedelta) -> Decimal:
    """A period in seconds, exact to the microsecond."""
    seconds = value.total_seconds() if isinstance(value, dt.timedelta) else value
    return round(Decimal(str(seconds)), 6)
