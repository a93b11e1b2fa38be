"""Zone master-data jobs: cleanup, duplicates, clusters, golden records and lineage,
crosswalk, entity resolution, fuzzy matching, upserts and publishing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from goldenlake.functions.similarity import similarity
from goldenlake.functions.text import NORMALIZED_SQL, apply_missing_tokens, null_if_missing
from goldenlake.operators import golden as G
from goldenlake.operators import matching as M
from goldenlake.operators.components import connected_components
from goldenlake.operators.history import validity_periods
from goldenlake.operators.profiling import dimension_values, value_counts
from goldenlake.session import new_run_dir, stored
from goldenlake.sources import csv as csv_io
from goldenlake.sources import jdbc
from goldenlake.sources import merge
from goldenlake.sources.tables import (POSITION_COLS, SOURCE_FILE, SOURCE_ROW, drop_position,
                                       read_table, with_source_index)

log = logging.getLogger(__name__)

ZONE_TEXT = ("Borough", "Zone", "service_zone")
ZONE_COLUMNS = ("LocationID", "Borough", "Zone", "service_zone", "updated_at")
MATCH_FIELDS = ("Zone", "Borough")
ZONE_SCHEMA = StructType([
    StructField("LocationID", LongType()),
    StructField("Borough", StringType()),
    StructField("Zone", StringType()),
    StructField("service_zone", StringType()),
    StructField("updated_at", TimestampNTZType()),
])


# SQL of the same results (DuckDB dialect) over views named like the input tables;
# ``zone_lookup_rows`` is zone_lookup with its ``file_row_number`` (the stored order).
_TOKENS = "('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None')"
_RECORDS_SQL = f"""
SELECT LocationID,
  CASE WHEN Borough IN {_TOKENS} THEN NULL ELSE Borough END AS Borough,
  CASE WHEN Zone IN {_TOKENS} THEN NULL ELSE Zone END AS Zone,
  CASE WHEN service_zone IN {_TOKENS} THEN NULL ELSE service_zone END AS service_zone,
  updated_at, file_row_number AS pos
FROM zone_lookup_rows
"""
_KEYED_SQL = f"""
SELECT *, {NORMALIZED_SQL.format(c='Zone')} || '|' || {NORMALIZED_SQL.format(c='Borough')} AS match_key
FROM ({_RECORDS_SQL})
"""
_CLUSTERED_SQL = f"""
SELECT *, CASE WHEN match_key = '|' THEN 'lone:' || pos ELSE match_key END AS cluster
FROM ({_KEYED_SQL})
"""

CLEANED_ZONE_MASTER_SQL = f"""
SELECT LocationID, Borough, Zone, service_zone, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY Zone, Borough ORDER BY pos) AS rn
  FROM ({_RECORDS_SQL})) WHERE rn = 1
"""

ZONE_EXACT_DUPLICATES_SQL = f"""
SELECT LocationID, Borough, Zone, service_zone, updated_at,
       count(*) OVER (PARTITION BY Zone, Borough) AS occurrences
FROM ({_RECORDS_SQL}) QUALIFY occurrences > 1
"""

BOROUGH_COUNTS_SQL = f"""
SELECT Borough, count(*) AS count FROM ({_RECORDS_SQL}) WHERE Borough IS NOT NULL
GROUP BY Borough
"""

MASTER_DIMENSIONS_SQL = f"""
SELECT DISTINCT 'borough' AS dimension, Borough AS value FROM ({CLEANED_ZONE_MASTER_SQL})
WHERE Borough IS NOT NULL
UNION SELECT DISTINCT 'service_zone', service_zone FROM ({CLEANED_ZONE_MASTER_SQL})
WHERE service_zone IS NOT NULL
"""

ZONE_COMPLETENESS_SQL = f"""
SELECT LocationID, Borough, Zone, service_zone, updated_at,
  100.0 * ((LocationID IS NOT NULL)::INT + (Borough IS NOT NULL)::INT + (Zone IS NOT NULL)::INT
           + (service_zone IS NOT NULL)::INT) / 4 AS completeness_score
FROM ({_RECORDS_SQL})
"""

ZONE_MATCH_CLUSTERS_SQL = f"""
SELECT LocationID, Zone, Borough, match_key,
  min(LocationID) OVER (PARTITION BY cluster) AS cluster_id,
  count(*) OVER (PARTITION BY cluster) AS cluster_size
FROM ({_CLUSTERED_SQL})
"""

GOLDEN_ZONES_SQL = f"""
WITH c AS ({_CLUSTERED_SQL}),
freq AS (SELECT cluster, service_zone, count(*) AS n FROM c WHERE service_zone IS NOT NULL
         GROUP BY ALL),
top AS (SELECT cluster, arg_min(service_zone, (-n, service_zone)) AS service_zone FROM freq
        GROUP BY cluster)
SELECT CASE WHEN min(c.match_key) = '|' THEN NULL ELSE min(c.match_key) END AS match_key,
  count(*) AS source_count, min(LocationID) AS LocationID,
  arg_min(Borough, (-length(Borough), pos)) FILTER (WHERE Borough IS NOT NULL) AS Borough,
  arg_min(Zone, (-length(Zone), pos)) FILTER (WHERE Zone IS NOT NULL) AS Zone,
  any_value(t.service_zone) AS service_zone
FROM c LEFT JOIN top t USING (cluster) GROUP BY c.cluster
"""

ZONE_MERGE_REPORT_SQL = f"""
SELECT sum(source_count)::BIGINT AS source_records, count(*) AS golden_records,
  (sum(source_count) - count(*))::BIGINT AS duplicates_merged,
  count(*) FILTER (WHERE source_count > 1) AS merged_clusters,
  coalesce(sum(source_count) FILTER (WHERE source_count > 1), 0)::BIGINT AS records_in_merged
FROM ({GOLDEN_ZONES_SQL})
"""

ZONE_DUPLICATE_PAIRS_SQL = f"""
WITH k AS (SELECT DISTINCT match_key, LocationID FROM ({_KEYED_SQL})
           WHERE match_key <> '|' AND LocationID IS NOT NULL)
SELECT a.LocationID AS left_id, b.LocationID AS right_id, a.match_key
FROM k a JOIN k b ON a.match_key = b.match_key AND a.LocationID < b.LocationID
"""

ZONE_ID_CROSSWALK_SQL = f"""
WITH c AS ({_CLUSTERED_SQL}),
g AS (SELECT cluster, min(LocationID) AS golden_id FROM c GROUP BY cluster)
SELECT c.LocationID AS source_id, min(g.golden_id) AS golden_id
FROM c JOIN g USING (cluster) WHERE c.LocationID IS NOT NULL GROUP BY c.LocationID
"""

ZONE_GOLDEN_POSITIONAL_SQL = f"""
SELECT CASE WHEN min(match_key) = '|' THEN NULL ELSE min(match_key) END AS match_key,
  max(LocationID) AS LocationID, arg_min_null(Borough, pos) AS Borough,
  arg_min_null(Zone, pos) AS Zone,
  arg_max_null(service_zone, pos) AS service_zone
FROM ({_CLUSTERED_SQL}) GROUP BY cluster
"""

ZONE_GOLDEN_MOST_RECENT_SQL = f"""
SELECT CASE WHEN min(match_key) = '|' THEN NULL ELSE min(match_key) END AS match_key,
  min(LocationID) AS LocationID,
  arg_max(Borough, (updated_at IS NOT NULL, coalesce(updated_at, TIMESTAMP '1900-01-01'), pos))
    FILTER (WHERE Borough IS NOT NULL) AS Borough,
  arg_max(Zone, (updated_at IS NOT NULL, coalesce(updated_at, TIMESTAMP '1900-01-01'), pos))
    FILTER (WHERE Zone IS NOT NULL) AS Zone,
  arg_max(service_zone, (updated_at IS NOT NULL, coalesce(updated_at, TIMESTAMP '1900-01-01'),
    pos)) FILTER (WHERE service_zone IS NOT NULL) AS service_zone
FROM ({_CLUSTERED_SQL}) GROUP BY cluster
"""

ZONE_MASTER_UPSERT_SQL = """
SELECT LocationID, Borough, Zone, service_zone, updated_at FROM zone_lookup_rows
QUALIFY row_number() OVER (PARTITION BY LocationID
  ORDER BY updated_at IS NULL, updated_at DESC, file_row_number DESC) = 1
"""

ZONE_MASTER_HISTORY_SQL = """
WITH last AS (SELECT * FROM zone_lookup_rows QUALIFY row_number() OVER (
  PARTITION BY LocationID, updated_at ORDER BY file_row_number DESC) = 1),
opened AS (SELECT * FROM last WINDOW zone AS (PARTITION BY LocationID ORDER BY updated_at NULLS FIRST)
  QUALIFY row_number() OVER zone = 1 OR NOT (
    Borough IS NOT DISTINCT FROM lag(Borough) OVER zone AND Zone IS NOT DISTINCT FROM lag(Zone) OVER zone
    AND service_zone IS NOT DISTINCT FROM lag(service_zone) OVER zone))
SELECT LocationID, Borough, Zone, service_zone, updated_at AS valid_from,
  lead(updated_at) OVER zone AS valid_to, lead(true) OVER zone IS NULL AS is_current
FROM opened WINDOW zone AS (PARTITION BY LocationID ORDER BY updated_at NULLS FIRST)
"""

ZONE_MERGE_SOURCES_SQL = f"""
SELECT c.pos AS source_index, c.match_key, g.LocationID AS golden_id, c.LocationID, c.Borough, c.Zone,
  c.service_zone, list_filter([
    CASE WHEN c.LocationID IS NOT DISTINCT FROM g.LocationID THEN 'LocationID' END,
    CASE WHEN c.Borough IS NOT DISTINCT FROM g.Borough THEN 'Borough' END,
    CASE WHEN c.Zone IS NOT DISTINCT FROM g.Zone THEN 'Zone' END,
    CASE WHEN c.service_zone IS NOT DISTINCT FROM g.service_zone THEN 'service_zone' END],
    lambda x: x IS NOT NULL) AS agrees_on
FROM ({_CLUSTERED_SQL}) c JOIN ({GOLDEN_ZONES_SQL}) g USING (match_key) WHERE g.source_count > 1
"""

ZONE_LINEAGE_SUMMARY_SQL = f"""
SELECT s.match_key, g.source_count, g.LocationID,
  count(*) FILTER (list_contains(s.agrees_on, 'LocationID')) AS location_id_agreed, g.Borough,
  count(*) FILTER (list_contains(s.agrees_on, 'Borough')) AS borough_agreed, g.Zone,
  count(*) FILTER (list_contains(s.agrees_on, 'Zone')) AS zone_agreed, g.service_zone,
  count(*) FILTER (list_contains(s.agrees_on, 'service_zone')) AS service_zone_agreed
FROM ({ZONE_MERGE_SOURCES_SQL}) s JOIN ({GOLDEN_ZONES_SQL}) g USING (match_key) GROUP BY ALL
"""

PUBLISHED_MASTER_COUNTS_SQL = f"""
SELECT 'boroughs' AS table_name, count(DISTINCT Borough) AS row_count
FROM ({CLEANED_ZONE_MASTER_SQL})
UNION ALL SELECT 'service_zones', count(DISTINCT service_zone) FROM ({CLEANED_ZONE_MASTER_SQL})
UNION ALL SELECT 'zones', count(*) FROM ({CLEANED_ZONE_MASTER_SQL})
"""


def _position():
    return F.struct(F.col(SOURCE_FILE), F.col(SOURCE_ROW))


def zone_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """zone_lookup with its stored position and the missing-token rule applied."""
    raw = read_table(spark, tables_dir, "zone_lookup", with_position=True)
    return apply_missing_tokens(raw, ZONE_TEXT)


def cleaned_zones(zones: DataFrame) -> DataFrame:
    """First record (stored order) per exact (Zone, Borough) pair, nulls equal."""
    return M.keep_first(zones, list(MATCH_FIELDS), _position())


def keyed_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.assign_match_keys(zone_records(spark, tables_dir), list(MATCH_FIELDS))


def golden_zones(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(records with match keys, golden records by the default zone rules)."""
    keyed = keyed_zones(spark, tables_dir)
    return keyed, G.golden_records(keyed, G.ZONE_RULES)


def golden_ids(records: DataFrame) -> DataFrame:
    """source_id and golden_id of every zone id in ``records``, as ``zone_records`` gives them."""
    keyed = M.assign_match_keys(records, list(MATCH_FIELDS))
    return G.crosswalk(keyed, G.golden_records(keyed, G.ZONE_RULES), "LocationID")


def _golden_output(golden: DataFrame, fields: list[str], with_count: bool) -> DataFrame:
    cols = [F.col("golden_key").alias("match_key")]
    if with_count:
        cols.append(F.col("source_count"))
    return golden.select(*cols, *fields)


# --- jobs -----------------------------------------------------------------------------

def zone_master_cleanup(spark: SparkSession, tables_dir: str,
                        export_path: str | None = None) -> DataFrame:
    """Clean the raw zone lookup: missing tokens to null, keep the first record per exact
    (Zone, Borough), export the kept rows as one CSV file (replacing an earlier export) and
    return them. ``clean_zone_master`` also gives the row counts."""
    return clean_zone_master(spark, tables_dir, export_path)[0]


def clean_zone_master(spark: SparkSession, tables_dir: str, export_path: str | None = None
                      ) -> tuple[DataFrame, dict[str, int]]:
    """The cleaned zones and the numbers of ``source_rows`` and ``cleaned_rows``, both counted
    while the export is written."""
    seen = Observation("zone_source")
    zones = zone_records(spark, tables_dir).observe(seen, F.count(F.lit(1)).alias("rows"))
    kept = stored(drop_position(cleaned_zones(zones)).select(*ZONE_COLUMNS), "cleaned-zones")
    path = export_path or f"{new_run_dir(spark, 'zone-master')}/cleaned_taxi_zones.csv"
    counts = {"source_rows": int(seen.get["rows"]), "cleaned_rows": csv_io.write_csv(kept, path)}
    log.warning("zone master cleanup: %s -> %s", counts, path)
    return kept, counts


def zone_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record whose raw (Zone, Borough) pair occurs more than once, with the count."""
    zones = zone_records(spark, tables_dir).select(*ZONE_COLUMNS)
    return M.exact_duplicates(zones, list(MATCH_FIELDS)).orderBy(F.asc_nulls_first("Zone"))


def borough_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per Borough value as entered (missing tokens dropped as nulls)."""
    zones = read_table(spark, tables_dir, "zone_lookup") \
        .select(null_if_missing("Borough").alias("Borough"))
    return value_counts(zones, "Borough")


def master_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borough and service-zone values of the cleaned master, as stored."""
    kept = cleaned_zones(zone_records(spark, tables_dir))
    return dimension_values(kept, {"borough": "Borough", "service_zone": "service_zone"}) \
        .orderBy("dimension", "value")


def zone_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record with the share of its four master fields that are filled."""
    zones = drop_position(zone_records(spark, tables_dir))
    return zones.select(*ZONE_COLUMNS, G.completeness_score(
        ["LocationID", "Borough", "Zone", "service_zone"]).alias("completeness_score"))


def zone_match_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its match key, cluster id (smallest id) and cluster size."""
    keyed = keyed_zones(spark, tables_dir)
    return M.cluster_members(keyed, "LocationID").select(
        "LocationID", "Zone", "Borough", "match_key", "cluster_id", "cluster_size")


def zone_golden_records(spark: SparkSession, tables_dir: str,
                        export_path: str | None = None) -> DataFrame:
    """One golden record per cluster by the default rules (id MINIMUM, Borough and Zone
    MOST_COMPLETE, service_zone MOST_FREQUENT), exported to CSV and returned."""
    _, golden = golden_zones(spark, tables_dir)
    out = stored(_golden_output(golden, ["LocationID", "Borough", "Zone", "service_zone"], True),
                 "golden-zones")
    path = export_path or f"{new_run_dir(spark, 'zone-golden')}/golden_zones.csv"
    csv_io.write_csv(out, path, single_file=False)
    return out


def zone_golden_most_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Golden records whose text fields come from the most recently updated record."""
    keyed = keyed_zones(spark, tables_dir)
    rules = {"LocationID": G.MINIMUM, "Borough": G.MOST_RECENT, "Zone": G.MOST_RECENT,
             "service_zone": G.MOST_RECENT}
    golden = G.golden_records(keyed, rules, recency="updated_at")
    return _golden_output(golden, list(rules), False)


def zone_golden_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Golden records by positional rules: id MAXIMUM, Borough and Zone FIRST,
    service_zone LAST."""
    keyed = keyed_zones(spark, tables_dir)
    rules = {"LocationID": G.MAXIMUM, "Borough": G.FIRST, "Zone": G.FIRST,
             "service_zone": G.LAST}
    return _golden_output(G.golden_records(keyed, rules), list(rules), False)


def zone_merge_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, golden = golden_zones(spark, tables_dir)
    return G.merge_report(golden)


def zone_duplicate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.duplicate_id_pairs(keyed_zones(spark, tables_dir), "LocationID")


def zone_id_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    keyed, golden = golden_zones(spark, tables_dir)
    return G.crosswalk(keyed, golden, "LocationID")


def zone_golden_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field-level lineage of every merged cluster, one row per alternative value."""
    keyed, golden = golden_zones(spark, tables_dir)
    return G.lineage_log(keyed, golden, G.ZONE_RULES)


def zone_merge_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source record behind each merged zone, by its position in the feed, with the fields
    in which it agrees with the golden record."""
    keyed = M.assign_match_keys(with_source_index(zone_records(spark, tables_dir)), list(MATCH_FIELDS))
    sources = G.merge_sources(keyed, stored(G.golden_records(keyed, G.ZONE_RULES), "golden-zones"),
                              list(G.ZONE_RULES))
    return sources.select("source_index", "match_key", F.col("_golden_LocationID").alias("golden_id"),
                          "LocationID", *ZONE_TEXT, "agrees_on")


def zone_lineage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per merged zone: each field's surviving value and how many records agree with it."""
    keyed, golden = golden_zones(spark, tables_dir)
    sources = G.merge_sources(keyed, stored(golden, "golden-zones"), list(G.ZONE_RULES))
    return G.lineage_summary(sources, {
        "LocationID": "location_id_agreed", "Borough": "borough_agreed", "Zone": "zone_agreed",
        "service_zone": "service_zone_agreed"})


def zone_master_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone's successive master records, as stored, with the period in which each was valid."""
    return validity_periods(read_table(spark, tables_dir, "zone_lookup", with_position=True),
                            "LocationID", "updated_at", ZONE_TEXT, _position())


def zone_entity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities of zone ids linked by shared ids or equal non-empty match keys,
    transitively. Each id is linked to the smallest one of its key, so no pairs are built."""
    keyed = keyed_zones(spark, tables_dir).where(F.col("LocationID").isNotNull())
    alike = keyed.where(F.col(M.LONE_FILE).isNull())
    least = alike.groupBy("match_key").agg(F.min("LocationID").alias("b"))
    by_key = alike.select("match_key", F.col("LocationID").alias("a")).join(least, "match_key")
    # Every id is linked to itself too, so ids with only an empty key still appear.
    by_id = keyed.select(F.col("LocationID").alias("a"), F.col("LocationID").alias("b"))
    comps = connected_components(by_key.select("a", "b").unionByName(by_id))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("entity_ids"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("location_id"), F.col("component").alias("entity_id"),
        "entity_ids")


def fuzzy_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null Zone names of the cleaned master, ordered by their first row."""
    kept = cleaned_zones(zone_records(spark, tables_dir))
    return kept.where(F.col("Zone").isNotNull()).groupBy(F.col("Zone").alias("name")) \
        .agg(F.min(_position()).alias("ord"))


def zone_fuzzy_matches(spark: SparkSession, tables_dir: str,
                       threshold: float = 0.85) -> DataFrame:
    """Near-duplicate zone names of the cleaned master; the earlier name is on the left.
    Candidates are complete for a ``threshold`` of 0.75 and more; less is refused."""
    return M.fuzzy_matches(fuzzy_names(spark, tables_dir), threshold)


def zone_name_change_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity between consecutive versions of each zone's name (old name on the left)."""
    zones = zone_records(spark, tables_dir)
    versions = zones.where(F.col("updated_at").isNotNull() & F.col("Zone").isNotNull()) \
        .select("LocationID", "updated_at", "Zone").distinct()
    w = Window.partitionBy("LocationID").orderBy("updated_at", "Zone")
    steps = versions.select(
        F.col("LocationID").alias("location_id"),
        F.lag("Zone").over(w).alias("old_zone"), F.col("Zone").alias("new_zone"),
        F.col("updated_at").alias("changed_at"))
    changed = steps.where(F.col("old_zone").isNotNull()
                          & (F.col("old_zone") != F.col("new_zone")))
    return changed.withColumn("score", similarity("old_zone", "new_zone"))


def zone_master_upsert(spark: SparkSession, tables_dir: str, master_path: str | None = None,
                       buckets: int = 16) -> DataFrame:
    """Apply zone_lookup as a change feed to a master table keyed by LocationID: newer
    rows (by updated_at, null oldest, then stored order) replace older ones."""
    path = master_path or f"{new_run_dir(spark, 'zone-master-upsert')}/zones"
    feed = read_table(spark, tables_dir, "zone_lookup", with_position=True)
    prefer = F.struct(F.col("updated_at").isNotNull(), F.col("updated_at"),
                      F.col(SOURCE_FILE), F.col(SOURCE_ROW))
    merge.merge_into(feed, path, ["LocationID"], prefer, buckets=buckets)
    return merge.read_table(spark, path, list(ZONE_COLUMNS))


def publish_master_tables(spark: SparkSession, tables_dir: str, url: str | None = None,
                          properties: dict | None = None, schema: str = "mdm") -> DataFrame:
    """Publish boroughs, service zones and zones from the cleaned master to a database,
    replacing earlier tables, and read their row counts back from the database.

    Without ``url`` an in-memory embedded Derby database of this process is used."""
    if url is None:
        url = f"jdbc:derby:memory:{new_run_dir(spark, 'mdm').rsplit('/', 1)[-1]};create=true"
    kept = drop_position(cleaned_zones(zone_records(spark, tables_dir)))
    tables = {
        "boroughs": kept.where(F.col("Borough").isNotNull())
        .select(F.col("Borough").alias("borough_name")).distinct(),
        "service_zones": kept.where(F.col("service_zone").isNotNull())
        .select(F.col("service_zone").alias("service_zone_name")).distinct(),
        "zones": kept.select(F.col("LocationID").alias("location_id"),
                             F.col("Zone").alias("zone_name"),
                             F.col("Borough").alias("borough"), "service_zone"),
    }
    counts = None
    for name, df in tables.items():
        jdbc.replace_table(df, url, f"{schema}.{name}", properties)
        c = jdbc.count_rows(spark, url, f"{schema}.{name}", properties).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"))
        counts = c if counts is None else counts.unionByName(c)
    return counts


def zone_csv_load(spark: SparkSession, tables_dir: str, csv_path: str | None = None) -> DataFrame:
    """Export the zone lookup as one CSV file and load it with the fixed zone schema;
    missing-value tokens in text fields, quoted or not, become null."""
    path = csv_path or f"{new_run_dir(spark, 'zone-csv')}/taxi_zone_lookup.csv"
    csv_io.write_csv(read_table(spark, tables_dir, "zone_lookup"), path)
    return csv_io.read_csv(spark, path, ZONE_SCHEMA)


def zone_fuzzy_matches_approx(spark: SparkSession, tables_dir: str,
                              threshold: float = 0.85) -> DataFrame:
    """Near-duplicate zone names by locality-sensitive hashing plus exact verification:
    may miss a few pairs, never reports a wrong one."""
    return M.fuzzy_matches_lsh(fuzzy_names(spark, tables_dir), threshold)
