"""Approximate summaries with mergeable sketches: they aggregate map-side into fixed-size
states, so cost does not depend on group sizes or skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_counts(df: DataFrame, columns: Sequence[str], names: Sequence[str],
                           union_name: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values per column and over their union, from one HLL
    sketch per column (the union sketch is the merge of the column sketches, no rescan).
    ``lg_k = 14`` gives a relative standard error near 0.8%."""
    sketches = df.agg(*[F.hll_sketch_agg(F.col(c).cast("bigint"), lg_k).alias(f"_s{i}")
                        for i, c in enumerate(columns)])
    union = F.col("_s0")
    for i in range(1, len(columns)):
        union = F.hll_union(union, F.col(f"_s{i}"), True)
    return sketches.select(*[F.hll_sketch_estimate(F.col(f"_s{i}")).alias(n)
                             for i, n in enumerate(names)],
                           F.hll_sketch_estimate(union).alias(union_name))


def approx_quantiles(df: DataFrame, group: str, value: str, quantiles: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Per-group approximate quantiles (each an actual value of the group; rank error
    about ``1 / accuracy`` of the group size), nulls skipped."""
    q = df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.percentile_approx(value, list(quantiles), accuracy).alias("_q"))
    return q.select(group, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, k: int, key_name: str,
                  count_name: str) -> DataFrame:
    """The ``k`` most frequent non-null keys with their counts, most frequent first.

    Counting per key is combined map-side, so each task ships one row per distinct key it
    saw; with a key domain as small as zone ids this is cheaper than a sketch and exact."""
    counts = (df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(key_name))
              .agg(F.count(F.lit(1)).alias(count_name)))
    return counts.orderBy(F.desc(count_name), F.asc(key_name)).limit(k)
