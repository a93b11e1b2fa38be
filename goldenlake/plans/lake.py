"""Lake jobs in a bronze / silver / gold / master layout.

Bronze holds raw inputs as versioned tables (see ``goldenlake.sources.lake``); silver the
cleaned trips and standardised zones; gold the daily and per-zone aggregates; master the
observed code tables. Every write replaces its table as a whole, so rerunning a job after a
stop at any point converges to the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldenlake.operators.golden import ZONE_RULES, crosswalk, lineage_log, merge_report
from goldenlake.operators.quality import integrity_counts, used_keys
from goldenlake.plans import trips as T
from goldenlake.plans.zones import (GOLDEN_ZONES_SQL, ZONE_ID_CROSSWALK_SQL, golden_ids,
                                    golden_zones)
from goldenlake.session import new_run_dir, stored
from goldenlake.sources import csv as csv_io
from goldenlake.sources import lake
from goldenlake.sources.tables import read_table

BRONZE_TRIPS = "bronze/yellow_tripdata"
BRONZE_ZONES = "bronze/taxi_zones"
# The golden zone id of every zone id, as the silver and reject tables were made with.
SILVER_ZONE_IDS = "silver/zone_ids"
ZONE_CHANGES = ("released", "rekeyed", "rejected_changed", "unchanged")
# Default commit times of the three trip versions written by the jobs below.
VERSION_TIMES = ("2024-03-01 00:00:00", "2024-03-02 00:00:00", "2024-03-03 00:00:00")
LOAD_TIME = "2024-03-04 00:00:00"


def _root(spark: SparkSession, lake_root: str | None) -> str:
    return (lake_root or new_run_dir(spark, "lake")).rstrip("/")


def ingest_bronze(spark: SparkSession, tables_dir: str, lake_root: str,
                  snapshot_ts: str = VERSION_TIMES[0]) -> DataFrame:
    """Land trips and zone_lookup as version 0 of bronze tables, read them back and reconcile
    row and column counts. If either table exists, nothing is written. Both appear at the same
    moment, so a landing that was stopped anywhere can be repeated."""
    for target in (BRONZE_TRIPS, BRONZE_ZONES):
        if lake.current_version(spark, f"{lake_root}/{target}") is not None:
            raise lake.TableExistsError(f"table {lake_root}/{target} already exists")
    staged = []
    for table_name, source, target in (("yellow_tripdata", "trips", BRONZE_TRIPS),
                                       ("taxi_zones", "zone_lookup", BRONZE_ZONES)):
        df = read_table(spark, tables_dir, source, with_position=True)
        source_columns = len(df.columns) - 2
        path = f"{lake_root}/{target}"
        staged.append((table_name, source_columns,
                       lake.stage_version(df, path, snapshot_ts, create=True)))
    lake.commit(spark, [table for _, _, table in staged], lake_root)
    result = None
    for table_name, source_columns, table in staged:
        version, source_rows = table.version, table.written
        back = lake.read_version(spark, table.path, version)
        r = back.agg(F.count(F.lit(1)).alias("table_rows")).select(
            F.lit(table_name).alias("table_name"), F.lit(version).cast("bigint").alias("version"),
            F.lit(source_rows).cast("bigint").alias("source_rows"),
            F.col("table_rows").cast("bigint"),
            F.lit(source_columns).cast("int").alias("source_columns"),
            F.lit(len(back.columns)).cast("int").alias("table_columns"))
        result = r if result is None else result.unionByName(r)
    return result.withColumn("matched", (F.col("source_rows") == F.col("table_rows"))
                             & (F.col("source_columns") == F.col("table_columns")))


def lake_bronze_ingest(spark: SparkSession, tables_dir: str,
                       lake_root: str | None = None) -> DataFrame:
    """Land the raw trip and zone files as version 0 of bronze tables and reconcile."""
    return ingest_bronze(spark, tables_dir, _root(spark, lake_root))


def add_processed_flag(spark: SparkSession, path: str,
                       snapshot_ts: str = VERSION_TIMES[1]) -> int:
    """Write a version adding ``processed = false`` to every row of the current version."""
    current = lake.read_latest(spark, path, with_position=True)
    return lake.write_version(current.withColumn("processed", F.lit(False)), path, snapshot_ts,
                              allow_new_columns=True)


def mark_first_processed(spark: SparkSession, path: str, n: int = 10,
                         snapshot_ts: str = VERSION_TIMES[2]) -> int:
    """Write a version with ``processed = true`` on the rows from the first n source rows."""
    current = lake.read_latest(spark, path, with_position=True)
    return lake.write_version(lake.mark_first_rows(current, n, "processed"), path, snapshot_ts)


def build_trip_versions(spark: SparkSession, tables_dir: str, lake_root: str,
                        times: tuple[str, str, str] = VERSION_TIMES, upto: int = 2) -> str:
    """Versions 0 (landed), 1 (adds ``processed``) and 2 (first ten trips processed) of the
    bronze trip table; returns the table path."""
    path = f"{lake_root}/{BRONZE_TRIPS}"
    trips = read_table(spark, tables_dir, "trips", with_position=True)
    lake.write_version(trips, path, times[0], create=True)
    if upto >= 1:
        add_processed_flag(spark, path, times[1])
    if upto >= 2:
        mark_first_processed(spark, path, 10, times[2])
    return path


def trips_add_processed_flag(spark: SparkSession, tables_dir: str,
                             lake_root: str | None = None) -> DataFrame:
    path = build_trip_versions(spark, tables_dir, _root(spark, lake_root), upto=1)
    return lake.read_version(spark, path, 1)


def trips_mark_first_processed(spark: SparkSession, tables_dir: str,
                               lake_root: str | None = None) -> DataFrame:
    path = build_trip_versions(spark, tables_dir, _root(spark, lake_root), upto=2)
    return lake.read_version(spark, path, 2)


def existing_trips(spark: SparkSession, tables_dir: str, lake_root: str | None,
                   times: tuple[str, str, str]) -> str:
    """The path of the versioned trip table under ``lake_root``. Only where there is none yet,
    it is built first, with ``times`` as its versions' times."""
    root = _root(spark, lake_root)
    path = f"{root}/{BRONZE_TRIPS}"
    if lake.current_version(spark, path) is None:
        build_trip_versions(spark, tables_dir, root, times)
    return path


def load_waiting_trips(spark: SparkSession, tables_dir: str, lake_root: str,
                       snapshot_ts: str = LOAD_TIME) -> DataFrame:
    """Check the trips that aren't marked as processed, append them to the silver and the reject
    table, and mark them in a new version of the trip table: target, rows_before, rows_added and
    rows_after of both tables.

    All three tables change at the same moment. A run that is stopped before has changed nothing,
    and one that finds no trips waiting writes nothing, so runs can be repeated at any time. The
    first run also loads the trips that are marked already."""
    trips = f"{lake_root}/{BRONZE_TRIPS}"
    current = lake.read_latest(spark, trips, with_position=True)
    targets = {"cleaned": f"{lake_root}/{T.SILVER_CLEANED}",
               "rejected": f"{lake_root}/{T.SILVER_REJECTED}"}

    def staged(marked: bool) -> list[lake.Staged]:
        checked = T.split_clean_rejected(T.flagged_rekeyed_trips(
            spark, tables_dir, current.where(F.coalesce("processed", F.lit(False)) == marked)))
        return [lake.stage_version(rows, path, snapshot_ts, create=marked, append=not marked)
                for rows, path in zip(checked, targets.values())]

    if lake.current_version(spark, targets["cleaned"]) is None:
        for path in targets.values():
            if lake.is_plain_table(spark, path):
                raise lake.TableExistsError(f"{path} was written as a whole; load into another lake")
        lake.commit(spark, staged(marked=True), lake_root)
    added = dict.fromkeys(targets, 0)
    if not current.where(~F.coalesce("processed", F.lit(False))).isEmpty():
        loads = staged(marked=False)
        marks = lake.stage_version(current.withColumn("processed", F.lit(True)), trips, snapshot_ts)
        lake.commit(spark, [*loads, marks], lake_root)
        added = {target: load.written for target, load in zip(targets, loads)}
    counts = [lake.read_latest(spark, path).agg(F.count(F.lit(1)).alias("rows_after")).select(
        F.lit(target).alias("target"), (F.col("rows_after") - added[target]).alias("rows_before"),
        F.lit(added[target]).cast("long").alias("rows_added"), "rows_after")
        for target, path in targets.items()]
    return counts[0].unionByName(counts[1])


def trips_incremental_load(spark: SparkSession, tables_dir: str,
                           lake_root: str | None = None) -> DataFrame:
    """Load the trips that are still to be processed. Where there is no lake yet, one is begun
    whose first ten trips are processed."""
    root = _root(spark, lake_root)
    existing_trips(spark, tables_dir, root, VERSION_TIMES)
    return load_waiting_trips(spark, tables_dir, root)


def sync_trips_with_zones(spark: SparkSession, tables_dir: str, records: DataFrame, lake_root: str,
                          snapshot_ts: str = LOAD_TIME) -> DataFrame:
    """Bring the silver and the reject table up to date with the zone master's ``records`` (see
    ``zone_records``), and count the trips by ``change``:

    - released: rejected before, in silver now
    - rekeyed: in silver before and now, with another zone id
    - rejected_changed: rejected before and now, with another zone id or other failed rules
    - unchanged: all others, also when the tables are made by this run

    The lake keeps the golden id of every zone id beside both tables, so what changed is known from a
    small table and no trips are compared. All three are committed at once; if no zone id changed,
    nothing is written. Zone records are expected to be added or replaced, but not to vanish."""
    targets = [f"{lake_root}/{table}" for table in (T.SILVER_CLEANED, T.SILVER_REJECTED, SILVER_ZONE_IDS)]
    versions = [lake.current_version(spark, path) for path in targets]
    begins = versions[2] is None
    if begins and (versions[:2] != [None, None] or any(lake.is_plain_table(spark, p) for p in targets[:2])):
        raise lake.TableExistsError(f"it isn't known with which zones {targets[0]} was made")
    now = stored(golden_ids(records), "zone-ids")
    before = now if begins else lake.read_latest(spark, targets[2])
    ids = stored(before.withColumnRenamed("golden_id", "before").join(
        now.withColumnRenamed("golden_id", "now"), "source_id", "full"), "zone-id-changes")

    trips = T.flag_own_values(read_table(spark, tables_dir, "trips"), T.known_vendors(spark, tables_dir))
    for role, column in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        trips = trips.join(ids.select(F.col("source_id").alias(f"{role}_id"), F.col("before").alias(f"{role}_before"),
                                      F.col("now").alias(f"{role}_now")), F.col(column) == F.col(f"{role}_id"), "left")
    if begins or not ids.where(~F.col("before").eqNullSafe(F.col("now"))).isEmpty():
        checked = T.split_clean_rejected(trips.withColumns({
            "PULocationID": F.coalesce("pickup_now", "PULocationID"), "pickup_zone_ok": F.col("pickup_now").isNotNull(),
            "DOLocationID": F.coalesce("dropoff_now", "DOLocationID"), "dropoff_zone_ok": F.col("dropoff_now").isNotNull()}))
        lake.commit(spark, [lake.stage_version(rows, path, snapshot_ts, create=begins)
                            for rows, path in zip([*checked, now], targets)], lake_root)

    own = F.col("vendor_ok") & F.col("pickup_time_ok") & F.col("time_order_ok") & F.col("fare_ok")
    was, is_now = (own & F.col(f"pickup_{time}").isNotNull() & F.col(f"dropoff_{time}").isNotNull()
                   for time in ("before", "now"))

    def moved(role: str, column: str):
        """Whether the trip's id changed. One that becomes known may keep its id."""
        return ~F.coalesce(f"{role}_before", column).eqNullSafe(F.coalesce(f"{role}_now", column))

    def known_anew(role: str):
        return F.col(f"{role}_before").isNull() != F.col(f"{role}_now").isNull()

    other_id = moved("pickup", "PULocationID") | moved("dropoff", "DOLocationID")
    change = (F.when(~was & is_now, "released").when(was & is_now & other_id, "rekeyed")
              .when(~was & ~is_now & (other_id | known_anew("pickup") | known_anew("dropoff")), "rejected_changed")
              .otherwise("unchanged"))
    counts = trips.groupBy(change.alias("change")).agg(F.count(F.lit(1)).alias("trips"))
    return spark.createDataFrame([(name,) for name in ZONE_CHANGES], "change string").join(
        counts, "change", "left").select("change", F.coalesce("trips", F.lit(0)).alias("trips"))


def version_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows that occur more often in one of two tables than in the other: their columns,
    ``change`` ("added" if ``after`` has more, else "removed") and ``copies``, the difference.
    Columns that one table lacks are null there; nulls are equal. Each table is counted before
    the counts meet, so repeated rows are moved once."""
    columns = [*before.columns, *[c for c in after.columns if c not in before.columns]]

    def counted(rows: DataFrame, sign: int) -> DataFrame:
        return rows.groupBy(*rows.columns).agg((F.count(F.lit(1)) * sign).alias("_more"))

    more = F.col("_more")
    return (counted(before, -1).unionByName(counted(after, 1), allowMissingColumns=True)
            .groupBy(*columns).agg(F.sum("_more").alias("_more")).where(more != 0)
            .select(*columns, F.when(more > 0, "added").otherwise("removed").alias("change"),
                    F.abs(more).alias("copies")))


def trips_version_changes(spark: SparkSession, tables_dir: str, a: int = 1, b: int = 2,
                          lake_root: str | None = None) -> DataFrame:
    """The trips that changed from version ``a`` of the trip table to version ``b``."""
    path = existing_trips(spark, tables_dir, lake_root, VERSION_TIMES)
    before, after = (lake.read_version(spark, path, version) for version in (a, b))
    columns = [*T.TRIP_COLUMNS, "processed"]
    flag = F.lit(None).cast("boolean")
    return version_changes(*[
        (rows if "processed" in rows.columns else rows.withColumn("processed", flag)).select(*columns)
        for rows in (before, after)])


def trips_snapshot_history(spark: SparkSession, tables_dir: str, n: int = 3,
                           lake_root: str | None = None,
                           times: tuple[str, str, str] = VERSION_TIMES) -> DataFrame:
    path = existing_trips(spark, tables_dir, lake_root, times)
    return lake.history(spark, path, n).select(
        "version", "snapshot_ts", F.col("operation"), "row_count")


def trips_snapshot_describe(spark: SparkSession, tables_dir: str,
                            lake_root: str | None = None) -> DataFrame:
    return lake.describe(spark, existing_trips(spark, tables_dir, lake_root, VERSION_TIMES))


def trips_snapshot_latest(spark: SparkSession, tables_dir: str,
                          lake_root: str | None = None) -> DataFrame:
    return lake.read_latest(spark, existing_trips(spark, tables_dir, lake_root, VERSION_TIMES))


def trips_as_of_version(spark: SparkSession, tables_dir: str, v: int = 1,
                        lake_root: str | None = None) -> DataFrame:
    path = existing_trips(spark, tables_dir, lake_root, VERSION_TIMES)
    return lake.read_version(spark, path, v)


def trips_as_of_time(spark: SparkSession, tables_dir: str,
                     t: str | dt.datetime = "2024-03-02 12:00:00",
                     lake_root: str | None = None,
                     times: tuple[str, str, str] = VERSION_TIMES) -> DataFrame:
    path = existing_trips(spark, tables_dir, lake_root, times)
    return lake.read_as_of(spark, path, t)


def refresh_lake(spark: SparkSession, tables_dir: str, lake_root: str) -> DataFrame:
    """Rebuild silver, gold and master tables from the raw inputs, each fully replaced.

    Each table is written by its own job, and later ones read what is written, so the long
    cleaning plan runs once. Returns each table's path and row count as read back."""
    T.zones_standardized(spark, tables_dir, lake_root)
    T.trips_cleaned(spark, tables_dir, lake_root)
    T.write_daily_metrics(spark, lake_root)
    T.write_zone_analytics(spark, lake_root)
    T.master_code_tables(spark, tables_dir, lake_root)
    out = None
    for rel in ("silver/trips_cleaned", "silver/zones_standardized", "gold/daily_metrics",
                "gold/zone_analytics", "master/vendors", "master/payment_types"):
        c = spark.read.parquet(f"{lake_root}/{rel}").agg(
            F.count(F.lit(1)).alias("row_count")).select(F.lit(rel).alias("table_path"),
                                                         "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def lake_batch_refresh(spark: SparkSession, tables_dir: str,
                       lake_root: str | None = None) -> DataFrame:
    return refresh_lake(spark, tables_dir, _root(spark, lake_root))


def zone_master_refresh(spark: SparkSession, tables_dir: str,
                        output_root: str | None = None) -> DataFrame:
    """The full zone master process: golden records (exported as CSV), lineage log, merge
    report, id crosswalk and re-keyed trips are written; then trip integrity is checked
    against the golden master using the written re-keyed trips."""
    root = _root(spark, output_root)
    keyed, golden = golden_zones(spark, tables_dir)
    golden_out = golden.select(F.col("golden_key").alias("match_key"), "source_count",
                               "LocationID", "Borough", "Zone", "service_zone")
    golden_out = stored(golden_out, "golden-zones")
    csv_io.write_csv(golden_out, f"{root}/golden/golden_zones.csv", single_file=False)
    lineage_log(keyed, golden, ZONE_RULES).write.mode("overwrite").json(
        f"{root}/lineage", ignoreNullFields=False)
    merge_report(golden).write.mode("overwrite").parquet(f"{root}/merge_report")
    walk = crosswalk(keyed, golden, "LocationID")
    walk.write.mode("overwrite").parquet(f"{root}/crosswalk")
    walk = spark.read.parquet(f"{root}/crosswalk")
    T.rekeyed_trips(read_table(spark, tables_dir, "trips"), walk) \
        .write.mode("overwrite").parquet(f"{root}/trips_rekeyed")
    rekeyed = spark.read.parquet(f"{root}/trips_rekeyed")
    used = used_keys(rekeyed, T.ZONE_KEYS, "location_id")
    return integrity_counts(used, golden_out.select(F.col("LocationID").alias("location_id")),
                            "location_id")


# SQL of zone_master_refresh's integrity row (DuckDB dialect; see goldenlake.plans.zones).
ZONE_MASTER_REFRESH_SQL = f"""
WITH walk AS ({ZONE_ID_CROSSWALK_SQL}),
rekeyed AS (
  SELECT coalesce(p.golden_id, t.PULocationID) AS pu, coalesce(d.golden_id, t.DOLocationID) AS du
  FROM trips t LEFT JOIN walk p ON p.source_id = t.PULocationID
  LEFT JOIN walk d ON d.source_id = t.DOLocationID),
used AS (SELECT DISTINCT id FROM (SELECT pu AS id FROM rekeyed UNION ALL SELECT du FROM rekeyed)
         WHERE id IS NOT NULL),
master AS (SELECT DISTINCT LocationID FROM ({GOLDEN_ZONES_SQL}) WHERE LocationID IS NOT NULL)
SELECT (SELECT count(*) FROM used) AS used_ids, (SELECT count(*) FROM master) AS master_ids,
  (SELECT count(*) FROM used WHERE id NOT IN (SELECT LocationID FROM master)) AS orphan_ids,
  (SELECT count(*) FROM master WHERE LocationID NOT IN (SELECT id FROM used)) AS unused_ids,
  (SELECT count(*) FROM used WHERE id NOT IN (SELECT LocationID FROM master)) = 0 AS passed
"""
