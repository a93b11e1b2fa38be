"""Exact quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(counts: DataFrame, keys: Sequence[str], value: str, count: str,
                    shares: Mapping[str, float]) -> DataFrame:
    """``keys`` and one DOUBLE column per entry of ``shares`` (name: share from 0 to 1).

    ``counts`` has one row per group and distinct value with its number of rows, so only
    distinct values are sorted, however many rows a group has. The quantile lies at
    ``share * (rows - 1)`` of the sorted rows, counted from 0; between two rows it is
    interpolated linearly."""
    whole = Window.partitionBy(*keys)
    upto = whole.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumns({
        "_end": F.sum(count).over(upto), "_rows": F.sum(count).over(whole), "_value": F.col(value).cast("double")})
    start, end = F.col("_end") - F.col(count), F.col("_end")

    def value_at(row):
        return F.max(F.when((start <= row) & (row < end), F.col("_value")))

    def quantile(share: float):
        place = F.lit(share) * (F.col("_rows") - 1)
        low, high = value_at(F.floor(place)), value_at(F.ceil(place))
        return low + (high - low) * F.max(place - F.floor(place))

    return placed.groupBy(*keys).agg(*[quantile(share).alias(name) for name, share in shares.items()])
