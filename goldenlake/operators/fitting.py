"""Linear estimates per group that a few wrong rows can't spoil."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSES = 4
SPREAD = 4.0
LEAST_ROWS = 30


def robust_lines(rows: DataFrame, group: str, features: Sequence[str], target: str) -> DataFrame:
    """``group``, ``rows`` and ``weights`` (a constant, then one weight per feature) of groups with
    ``LEAST_ROWS`` rows or more, for estimating ``target`` from ``features``.

    Least squares over the rows that lie within ``SPREAD`` times the median error of the estimate
    so far, beginning with the group's median; repeated ``PASSES`` times. Spark adds up the sums
    of squares; the driver solves one small system per group, so ``group`` should be a code with
    few values. Rows with a null in any column don't count."""
    spark = rows.sparkSession
    rows = rows.select(group, *features, target).dropna()
    x = [F.lit(1.0), *[F.col(feature).cast("double") for feature in features]]
    y = F.col(target).cast("double")
    size = len(x)
    schema = f"{group} {rows.schema[group].dataType.simpleString()}, rows long, weights array<double>"
    start = rows.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), F.percentile_approx(target, 0.5).alias("m"))
    fits = {r[group]: (r["rows"], [float(r["m"]), *[0.0] * len(features)])
            for r in start.where(F.col("rows") >= LEAST_ROWS).collect()}
    for _ in range(PASSES if fits else 0):
        known = spark.createDataFrame([(key, *fit) for key, fit in fits.items()], schema)
        error = F.abs(y - sum(x[i] * F.col("weights")[i] for i in range(size)))
        judged = rows.join(F.broadcast(known), group).withColumn("_error", error)
        usual = judged.groupBy(group).agg((F.percentile_approx("_error", 0.5) * SPREAD).alias("_usual"))
        kept = judged.join(F.broadcast(usual), group).where(F.col("_error") <= F.col("_usual"))
        sums = kept.groupBy(group).agg(
            F.array(*[F.sum(a * b) for a in x for b in x]).alias("squares"),
            F.array(*[F.sum(a * y) for a in x]).alias("products")).collect()
        for r in sums:
            weights = np.linalg.lstsq(np.reshape(r["squares"], (size, size)), r["products"], rcond=None)[0]
            fits[r[group]] = (fits[r[group]][0], weights.tolist())
    return spark.createDataFrame([(key, *fit) for key, fit in fits.items()], schema)
