"""Golden records: merge each cluster of matching records into one, field by field.

A survivorship rule is an aggregate expression over a cluster. All rules are built-in
aggregates (``min``, ``max``, ``min_by``, ``max_by``, ``mode``), so one ``groupBy`` computes a
whole golden record with map-side partial aggregation, whatever the cluster sizes. Callers
may also pass their own aggregate ``Column`` as a rule.

Order-dependent rules use the stored position of each record (``_source_file``,
``_source_row``), captured when the table was read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldenlake.operators.matching import CLUSTER_COLS, LONE_FILE, MATCH_KEY
from goldenlake.sources.tables import SOURCE_FILE, SOURCE_ROW

MINIMUM = "MINIMUM"
MAXIMUM = "MAXIMUM"
MOST_COMPLETE = "MOST_COMPLETE"
MOST_FREQUENT = "MOST_FREQUENT"
MOST_RECENT = "MOST_RECENT"
FIRST = "FIRST"
LAST = "LAST"
RULES = (MINIMUM, MAXIMUM, MOST_COMPLETE, MOST_FREQUENT, MOST_RECENT, FIRST, LAST)

# Default rules for the zone master.
ZONE_RULES = {"LocationID": MINIMUM, "Borough": MOST_COMPLETE, "Zone": MOST_COMPLETE,
              "service_zone": MOST_FREQUENT}


def _position() -> Column:
    return F.struct(F.col(SOURCE_FILE), F.col(SOURCE_ROW))


def survivorship(field: str, rule: str | Column, recency: str | None = None) -> Column:
    """Aggregate expression choosing the surviving value of ``field`` in a cluster.

    MINIMUM / MAXIMUM: smallest / largest non-null value.
    MOST_COMPLETE: the non-null value with the most characters; ties to the earliest record.
    MOST_FREQUENT: the non-null value held by most records; ties to the smallest value.
    MOST_RECENT: the value of the record with the latest ``recency`` among records where the
      field is not null; null recency ranks lowest; ties to the later record.
    FIRST / LAST: the value of the first / last record in stored order, even if null.
    """
    if isinstance(rule, Column):
        return rule
    c = F.col(field)
    if rule == MINIMUM:
        return F.min(c)
    if rule == MAXIMUM:
        return F.max(c)
    if rule == MOST_COMPLETE:
        return F.min_by(c, F.when(c.isNotNull(), F.struct(-F.length(c), _position())))
    if rule == MOST_FREQUENT:
        return F.mode(c, deterministic=True)
    if rule == MOST_RECENT:
        if recency is None:
            raise ValueError("MOST_RECENT needs a recency (timestamp) column")
        ts = F.col(recency)
        return F.max_by(c, F.when(c.isNotNull(), F.struct(ts.isNotNull(), ts, _position())))
    if rule == FIRST:
        return F.min_by(c, _position())
    if rule == LAST:
        return F.max_by(c, _position())
    raise ValueError(f"unknown survivorship rule {rule!r}; expected one of {RULES}")


def golden_records(keyed: DataFrame, rules: Mapping[str, str | Column],
                   recency: str | None = None) -> DataFrame:
    """One record per cluster of ``keyed`` (output of ``assign_match_keys``).

    Columns: match_key (null for a record alone because its key is empty), source_count,
    then each field of ``rules`` in order, plus the cluster identity columns so callers can
    join records to their golden record."""
    aggs = [F.count(F.lit(1)).alias("source_count")]
    aggs += [survivorship(f, r, recency).alias(f) for f, r in rules.items()]
    merged = keyed.groupBy(*CLUSTER_COLS).agg(*aggs)
    return merged.withColumn(
        "golden_key", F.when(F.col(LONE_FILE).isNull(), F.col(MATCH_KEY)))


def merge_report(golden: DataFrame) -> DataFrame:
    """Counts of a merge: source and golden records, duplicates merged, clusters of two or
    more and the records in them."""
    n = F.col("source_count")
    return golden.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("source_records"),
        F.count(F.lit(1)).alias("golden_records"),
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("duplicates_merged"),
        F.count_if(n > 1).alias("merged_clusters"),
        F.coalesce(F.sum(F.when(n > 1, n)), F.lit(0)).cast("bigint").alias("records_in_merged"),
    )


def crosswalk(keyed: DataFrame, golden: DataFrame, id_col: str) -> DataFrame:
    """Map every source id to the smallest golden id among the clusters holding a record
    with that id. Records are joined to their cluster's golden id on the cluster identity
    (null-safe, since lone records carry a null key part), then reduced per source id."""
    gold = golden.select(*[F.col(c).alias(f"_g_{c}") for c in CLUSTER_COLS],
                         F.col(id_col).alias("_golden_id"))
    cond = [keyed[c].eqNullSafe(gold[f"_g_{c}"]) for c in CLUSTER_COLS]
    return (keyed.where(F.col(id_col).isNotNull()).join(gold, cond, "inner")
            .groupBy(F.col(id_col).alias("source_id"))
            .agg(F.min("_golden_id").alias("golden_id")))


def lineage_log(keyed: DataFrame, golden: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Field-level lineage of merged clusters (two or more records), in long form.

    One row per (cluster, field, distinct value): match_key, source_count, field, rule,
    value (as text), records holding it, the earliest record position holding it, and
    whether it survived. Long form keeps every alternative without gathering a cluster's
    values into one array, so a huge cluster is just many rows."""
    merged = golden.where(F.col("source_count") > 1)
    key = F.col(MATCH_KEY)
    per_value = []
    for field, rule in rules.items():
        per_value.append(
            keyed.where(F.col(LONE_FILE).isNull())
            .groupBy(key, F.col(field).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min(F.struct(SOURCE_FILE, SOURCE_ROW)).alias("first_record"))
            .withColumns({"field": F.lit(field), "rule": F.lit(str(rule))}))
    values = per_value[0]
    for extra in per_value[1:]:
        values = values.unionByName(extra)
    winners = merged.select(
        F.col(MATCH_KEY).alias("_mk"), "source_count",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"),
                                     F.col(f).cast("string").alias("winner"))
                            for f in rules])).alias("_w"))
    return (values.join(winners, (values[MATCH_KEY] == winners["_mk"])
                        & (values["field"] == winners["_w.field"]), "inner")
            .select(MATCH_KEY, "source_count", "field", "rule", "value", "records",
                    "first_record",
                    F.col("value").eqNullSafe(F.col("_w.winner")).alias("survived")))


def merge_sources(keyed: DataFrame, golden: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Every record of the clusters of two or more with the cluster's surviving values as
    ``_golden_<field>`` and ``agrees_on``, the names of ``fields`` in which it equals them (null
    equals null)."""
    merged = golden.where(F.col("source_count") > 1).select(
        F.col(MATCH_KEY).alias("_golden_key"), "source_count",
        *[F.col(field).alias(f"_golden_{field}") for field in fields])
    agrees = [F.when(F.col(field).eqNullSafe(F.col(f"_golden_{field}")), F.lit(field)) for field in fields]
    return (keyed.where(F.col(LONE_FILE).isNull())
            .join(merged, F.col(MATCH_KEY) == F.col("_golden_key")).drop("_golden_key")
            .withColumn("agrees_on", F.array_compact(F.array(*agrees))))


def lineage_summary(sources: DataFrame, agreed: Mapping[str, str]) -> DataFrame:
    """One row per cluster of ``merge_sources``: match_key, source_count and, for each entry of
    ``agreed`` (field: name), the surviving value and the number of records that agree with it."""
    return sources.groupBy(MATCH_KEY, "source_count").agg(*[column for field, name in agreed.items() for column in (
        F.first(f"_golden_{field}").alias(field),
        F.count_if(F.array_contains("agrees_on", field)).alias(name))])


def completeness_score(fields: list[str]) -> Column:
    """100 * (non-null fields) / (number of fields), as DOUBLE."""
    filled = sum((F.col(f).isNotNull().cast("int") for f in fields), F.lit(0))
    return (filled * F.lit(100.0) / F.lit(float(len(fields)))).cast("double")
