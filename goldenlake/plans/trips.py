"""Taxi-trip jobs: zone-key integrity, the data-dictionary quality rules, re-keying to
golden zones, the silver and gold tables, reference code lists, retention, profiling and
approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldenlake.functions.time import ntz_literal, to_seconds
from goldenlake.functions.text import normalize
from goldenlake.operators import approx as X
from goldenlake.operators import golden as G
from goldenlake.operators import quality as Q
from goldenlake.operators.fitting import robust_lines
from goldenlake.operators.history import join_as_of
from goldenlake.operators.profiling import observed_codes, profile_tables
from goldenlake.operators.quantiles import exact_quantiles
from goldenlake.plans.zones import (GOLDEN_ZONES_SQL, ZONE_ID_CROSSWALK_SQL, ZONE_MASTER_HISTORY_SQL,
                                    cleaned_zones, golden_zones, zone_master_history, zone_records)
from goldenlake.session import new_run_dir, stored
from goldenlake.sources import lake
from goldenlake.sources.tables import read_table

TRIP_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "tip_amount", "tolls_amount", "total_amount",
    "congestion_surcharge", "Airport_fee")
SILVER_CLEANED, SILVER_REJECTED = "silver/trips_cleaned", "silver/trips_rejected"
ZONE_KEYS = {"as_pickup": "PULocationID", "as_dropoff": "DOLocationID"}
# Quality rules in report order: rule name -> flag column.
RULE_FLAGS = {"vendor": "vendor_ok", "pickup_zone": "pickup_zone_ok",
              "dropoff_zone": "dropoff_zone_ok", "pickup_time": "pickup_time_ok",
              "time_order": "time_order_ok", "fare": "fare_ok"}

USED_ZONE_IDS_SQL = """
SELECT location_id, bool_or(p) AS as_pickup, bool_or(d) AS as_dropoff FROM (
  SELECT PULocationID AS location_id, true AS p, false AS d FROM trips
  UNION ALL SELECT DOLocationID, false, true FROM trips) WHERE location_id IS NOT NULL
GROUP BY location_id
"""

_CLEANED_ZONE_IDS_SQL = """
SELECT DISTINCT LocationID FROM (
  SELECT *, row_number() OVER (PARTITION BY Zone, Borough ORDER BY file_row_number) AS rn
  FROM (SELECT LocationID,
          CASE WHEN Zone IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None')
               THEN NULL ELSE Zone END AS Zone,
          CASE WHEN Borough IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None')
               THEN NULL ELSE Borough END AS Borough, file_row_number
        FROM zone_lookup_rows)) WHERE rn = 1 AND LocationID IS NOT NULL
"""

ORPHAN_ZONE_IDS_SQL = f"""
SELECT DISTINCT location_id FROM (SELECT PULocationID AS location_id FROM trips
  UNION ALL SELECT DOLocationID FROM trips)
WHERE location_id IS NOT NULL AND location_id NOT IN ({_CLEANED_ZONE_IDS_SQL})
"""

UNUSED_ZONE_IDS_SQL = f"""
SELECT LocationID AS location_id FROM ({_CLEANED_ZONE_IDS_SQL})
WHERE LocationID NOT IN (SELECT PULocationID FROM trips WHERE PULocationID IS NOT NULL
                         UNION SELECT DOLocationID FROM trips WHERE DOLocationID IS NOT NULL)
"""

ZONE_ID_COUNTS_SQL = """
SELECT count(DISTINCT PULocationID) AS pickup_ids, count(DISTINCT DOLocationID) AS dropoff_ids,
  (SELECT count(DISTINCT id) FROM (SELECT PULocationID AS id FROM trips
     UNION ALL SELECT DOLocationID FROM trips)) AS any_ids
FROM trips
"""

ZONE_INTEGRITY_SQL = f"""
WITH used AS (SELECT DISTINCT id FROM (SELECT PULocationID AS id FROM trips
                UNION ALL SELECT DOLocationID FROM trips) WHERE id IS NOT NULL),
     master AS ({_CLEANED_ZONE_IDS_SQL})
SELECT (SELECT count(*) FROM used) AS used_ids, (SELECT count(*) FROM master) AS master_ids,
  (SELECT count(*) FROM used WHERE id NOT IN (SELECT LocationID FROM master)) AS orphan_ids,
  (SELECT count(*) FROM master WHERE LocationID NOT IN (SELECT id FROM used)) AS unused_ids,
  (SELECT count(*) FROM used WHERE id NOT IN (SELECT LocationID FROM master)) = 0 AS passed
"""

DUPLICATE_TRIP_ROWS_SQL = f"""
SELECT {', '.join(TRIP_COLUMNS)}, count(*) AS copies FROM trips
GROUP BY ALL HAVING count(*) > 1
"""

OBSERVED_CODE_LISTS_SQL = """
SELECT DISTINCT 'VendorID' AS column_name, CAST(VendorID AS BIGINT) AS code FROM trips
UNION SELECT DISTINCT 'RatecodeID', RatecodeID FROM trips WHERE RatecodeID IS NOT NULL
UNION SELECT DISTINCT 'payment_type', payment_type FROM trips
"""

_RULE_FLAGS_SELECT = f"""
SELECT t.*,
  coalesce(t.VendorID IS NOT NULL AND t.VendorID IN
           (SELECT code FROM trip_codes WHERE code_type = 'vendor'), false) AS vendor_ok,
  coalesce(t.PULocationID IN (SELECT LocationID FROM zone_lookup), false) AS pickup_zone_ok,
  coalesce(t.DOLocationID IN (SELECT LocationID FROM zone_lookup), false) AS dropoff_zone_ok,
  t.tpep_pickup_datetime IS NOT NULL AS pickup_time_ok,
  coalesce(t.tpep_dropoff_datetime > t.tpep_pickup_datetime, false) AS time_order_ok,
  coalesce(t.fare_amount >= 0, false) AS fare_ok
FROM trips t
"""

TRIP_RULE_FLAGS_SQL = _RULE_FLAGS_SELECT

TRIP_QUALITY_REPORT_SQL = f"""
WITH f AS ({_RULE_FLAGS_SELECT})
SELECT 'vendor' AS rule, count(*) AS checked, count(*) FILTER (NOT vendor_ok) AS failed FROM f
UNION ALL SELECT 'pickup_zone', count(*), count(*) FILTER (NOT pickup_zone_ok) FROM f
UNION ALL SELECT 'dropoff_zone', count(*), count(*) FILTER (NOT dropoff_zone_ok) FROM f
UNION ALL SELECT 'pickup_time', count(*), count(*) FILTER (NOT pickup_time_ok) FROM f
UNION ALL SELECT 'time_order', count(*), count(*) FILTER (NOT time_order_ok) FROM f
UNION ALL SELECT 'fare', count(*), count(*) FILTER (NOT fare_ok) FROM f
"""

MASTER_CODE_TABLES_SQL = """
SELECT o.code_type, o.code, c.label, o.trip_count FROM (
  SELECT 'vendor' AS code_type, CAST(VendorID AS BIGINT) AS code, count(*) AS trip_count
  FROM trips WHERE VendorID IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'payment_type', payment_type, count(*) FROM trips
  WHERE payment_type IS NOT NULL GROUP BY 2) o
LEFT JOIN trip_codes c ON c.code_type = o.code_type AND c.code = o.code
"""

EXPIRED_TRIP_ROWS_SQL = """
SELECT * FROM trips WHERE tpep_pickup_datetime IS NULL
   OR tpep_pickup_datetime >= TIMESTAMP '2024-03-01 00:00:00' - INTERVAL 30 DAY
"""

EXPIRED_TRIP_COLUMNS_SQL = """
SELECT CASE WHEN e THEN NULL ELSE VendorID END AS VendorID,
  CASE WHEN e THEN NULL ELSE tpep_pickup_datetime END AS tpep_pickup_datetime,
  CASE WHEN e THEN NULL ELSE tpep_dropoff_datetime END AS tpep_dropoff_datetime,
  passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
  payment_type, CASE WHEN e THEN NULL ELSE fare_amount END AS fare_amount, tip_amount,
  tolls_amount, total_amount, congestion_surcharge, Airport_fee
FROM (SELECT *, coalesce(tpep_pickup_datetime
        < TIMESTAMP '2031-02-15 00:00:00' - INTERVAL 84 MONTH, false) AS e FROM trips)
"""


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trips")


def _used(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.used_keys(_trips(spark, tables_dir), ZONE_KEYS, "location_id")


def _master_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_zones(zone_records(spark, tables_dir)).select(
        F.col("LocationID").alias("location_id")).where(F.col("location_id").isNotNull())


def trip_used_zone_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct zone ids used by trips, flagged by role (pickup, drop-off)."""
    return _used(spark, tables_dir)


def trip_orphan_zone_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone ids used by trips but missing from the cleaned (deduplicated) zone master."""
    return _used(spark, tables_dir).select("location_id").join(
        _master_ids(spark, tables_dir).distinct(), "location_id", "left_anti")


def zone_unused_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned zone master ids that no trip uses."""
    return _master_ids(spark, tables_dir).distinct().join(
        _used(spark, tables_dir).select("location_id"), "location_id", "left_anti")


def trip_zone_id_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct pickup, drop-off and overall zone ids, from one aggregation."""
    return Q.distinct_key_counts(_used(spark, tables_dir), list(ZONE_KEYS),
                                 ["pickup_ids", "dropoff_ids"], "any_ids")


def zone_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Used, master, orphan and unused zone-id counts against the cleaned master."""
    return Q.integrity_counts(_used(spark, tables_dir), _master_ids(spark, tables_dir),
                              "location_id")


def trip_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip rows submitted more than once (all columns equal, nulls equal), with counts."""
    return Q.repeated_rows(_trips(spark, tables_dir).select(*TRIP_COLUMNS))


def reference_code_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed vendor, rate and payment codes (null listed except for rate codes)."""
    return observed_codes(_trips(spark, tables_dir),
                          ["VendorID", "RatecodeID", "payment_type"],
                          keep_null=["VendorID", "payment_type"]) \
        .orderBy("column_name", F.asc_nulls_last("code"))


def known_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    codes = read_table(spark, tables_dir, "trip_codes")
    return codes.where(F.col("code_type") == "vendor").select("code")


def flag_trips(trips: DataFrame, vendor_codes: DataFrame, pickup_ids: DataFrame,
               dropoff_ids: DataFrame, key: str) -> DataFrame:
    """Add the six rule flags to every trip row; undecidable rules are false."""
    out = Q.flag_membership(trips, "PULocationID", pickup_ids, key, "pickup_zone_ok")
    out = Q.flag_membership(out, "DOLocationID", dropoff_ids, key, "dropoff_zone_ok")
    return flag_own_values(out, vendor_codes)


def flag_own_values(trips: DataFrame, vendor_codes: DataFrame) -> DataFrame:
    """Add the flags of the four rules that don't depend on the zone master."""
    out = Q.flag_membership(trips, "VendorID", vendor_codes, "code", "vendor_ok")
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return out.withColumns({
        "pickup_time_ok": pickup.isNotNull(),
        "time_order_ok": Q.decided(dropoff > pickup),
        "fare_ok": Q.decided(F.col("fare_amount") >= 0),
    })


def trip_rule_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip row with its six rule flags (zone rules against all zone_lookup ids)."""
    zone_ids = read_table(spark, tables_dir, "zone_lookup").select("LocationID")
    flagged = flag_trips(_trips(spark, tables_dir), known_vendors(spark, tables_dir),
                         zone_ids, zone_ids, "LocationID")
    return flagged.select(*TRIP_COLUMNS, *RULE_FLAGS.values())


def trip_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows checked and failing per quality rule."""
    return Q.rule_report(trip_rule_flags(spark, tables_dir), RULE_FLAGS)


def _crosswalk(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(ids that change, golden zones), both as written tables: their true sizes are known when
    the joins with the trips are planned, so small ones are broadcast and trips stay put."""
    keyed, golden = golden_zones(spark, tables_dir)
    golden = stored(golden, "golden-zones")
    walk = G.crosswalk(keyed, golden, "LocationID")
    return stored(walk.where(F.col("source_id") != F.col("golden_id")), "zone-crosswalk"), golden


def _write(df: DataFrame, lake_root: str, table: str) -> DataFrame:
    """Replace a lake table as a whole and read it back."""
    df.write.mode("overwrite").parquet(f"{lake_root}/{table}")
    return df.sparkSession.read.parquet(f"{lake_root}/{table}")


def _lake(spark: SparkSession, lake_root: str | None) -> str:
    return (lake_root or new_run_dir(spark, "lake")).rstrip("/")


def rekeyed_trips(trips: DataFrame, crosswalk: DataFrame) -> DataFrame:
    return Q.rekey(trips, ["PULocationID", "DOLocationID"], crosswalk, "source_id",
                   "golden_id")


def trips_rekeyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with pickup and drop-off zone ids replaced by their golden ids."""
    walk, _ = _crosswalk(spark, tables_dir)
    return rekeyed_trips(_trips(spark, tables_dir), walk)


def flagged_rekeyed_trips(spark: SparkSession, tables_dir: str,
                          trips: DataFrame | None = None) -> DataFrame:
    """Re-keyed ``trips`` (default: all of ``tables_dir``) with the rule flags; zone rules check
    golden ids."""
    walk, golden = _crosswalk(spark, tables_dir)
    golden_ids = stored(golden.select("LocationID").distinct(), "golden-ids")
    trips = _trips(spark, tables_dir) if trips is None else trips
    return flag_trips(rekeyed_trips(trips, walk),
                      known_vendors(spark, tables_dir), golden_ids, golden_ids, "LocationID")


def split_clean_rejected(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    all_ok = F.lit(True)
    for f in RULE_FLAGS.values():
        all_ok = all_ok & F.col(f)
    clean = flagged.where(all_ok).select(*TRIP_COLUMNS)
    rejected = flagged.where(~all_ok).select(
        *TRIP_COLUMNS, Q.failed_rules(RULE_FLAGS).alias("failed_rules"))
    return clean, rejected


def trips_cleaned(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Silver trips: re-keyed to golden zones and passing every rule. Writes them, and the rest
    with the rules that each row failed, to ``silver/`` of the lake. Each trip is written once;
    the trips are read twice instead, as the joins with the small zone tables cost little."""
    root = _lake(spark, lake_root)
    clean, rejected = split_clean_rejected(flagged_rekeyed_trips(spark, tables_dir))
    _write(rejected, root, SILVER_REJECTED)
    return _write(clean, root, SILVER_CLEANED)


def silver_trips(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """The trips that pass every rule: those loaded into the lake step by step, if it has any,
    else computed from the raw tables without being written."""
    if lake_root and lake.current_version(spark, f"{lake_root}/{SILVER_CLEANED}") is not None:
        return lake.read_latest(spark, f"{lake_root}/{SILVER_CLEANED}")
    return split_clean_rejected(flagged_rekeyed_trips(spark, tables_dir))[0]


def trips_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-keyed trips failing at least one rule, with the failed rule names."""
    return split_clean_rejected(flagged_rekeyed_trips(spark, tables_dir))[1]


def trips_dedup_silver(spark: SparkSession, tables_dir: str,
                       lake_root: str | None = None) -> DataFrame:
    """Silver trips with equal rows collapsed to one and counted in ``copies``, so that gold
    figures can be given with and without repeated submissions. Written to the lake."""
    root = _lake(spark, lake_root)
    distinct = silver_trips(spark, tables_dir, lake_root).groupBy(*TRIP_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"))
    return _write(distinct, root, "silver/trips_distinct")


def standardized_zones(golden: DataFrame) -> DataFrame:
    return golden.select(
        F.col("LocationID").alias("location_id"), F.col("Zone").alias("zone_name"),
        F.col("Borough").alias("borough"), "service_zone",
        G.completeness_score(["LocationID", "Borough", "Zone", "service_zone"])
        .alias("completeness_score"))


def zones_standardized(spark: SparkSession, tables_dir: str,
                       lake_root: str | None = None) -> DataFrame:
    """Silver zones: golden records under database column names with completeness, written to
    the lake."""
    _, golden = golden_zones(spark, tables_dir)
    return _write(standardized_zones(golden), _lake(spark, lake_root), "silver/zones_standardized")


def daily_metrics_from(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("fare_amount").alias("total_fare")) \
        .withColumn("avg_fare", F.col("total_fare") / F.col("trip_count"))


def write_daily_metrics(spark: SparkSession, lake_root: str) -> DataFrame:
    """Replace the lake's daily metrics by those of its silver trips."""
    clean = spark.read.parquet(f"{lake_root}/silver/trips_cleaned")
    return _write(daily_metrics_from(clean), lake_root, "gold/daily_metrics")


def daily_metrics(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Gold: trips, total and average fare per pickup date of the silver trips, written to the
    lake."""
    return _write(daily_metrics_from(silver_trips(spark, tables_dir, lake_root)),
                  _lake(spark, lake_root), "gold/daily_metrics")


def zone_analytics_from(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups, drop-offs and pickup fares per zone id of ``zones``; zeros when unused.
    Both roles are counted from one scan of the trips and one aggregation."""
    roles = clean.select(F.explode(F.array(
        F.struct(F.col("PULocationID").alias("location_id"), F.lit(1).alias("p"),
                 F.lit(0).alias("d"), F.col("fare_amount").alias("fare")),
        F.struct(F.col("DOLocationID").alias("location_id"), F.lit(0).alias("p"),
                 F.lit(1).alias("d"), F.lit(None).cast("double").alias("fare")),
    )).alias("_r")).select("_r.*")
    per_zone = roles.groupBy("location_id").agg(
        F.sum("p").cast("bigint").alias("pickups"), F.sum("d").cast("bigint").alias("dropoffs"),
        F.sum("fare").alias("pickup_fare"))
    ids = zones.select("location_id").where(F.col("location_id").isNotNull()).distinct()
    return ids.join(per_zone, "location_id", "left").select(
        "location_id", F.coalesce("pickups", F.lit(0)).cast("bigint").alias("pickups"),
        F.coalesce("dropoffs", F.lit(0)).cast("bigint").alias("dropoffs"),
        F.coalesce("pickup_fare", F.lit(0.0)).alias("pickup_fare"))


def write_zone_analytics(spark: SparkSession, lake_root: str) -> DataFrame:
    """Replace the lake's zone analytics by those of its silver trips and zones."""
    clean, zones = (spark.read.parquet(f"{lake_root}/silver/{table}")
                    for table in ("trips_cleaned", "zones_standardized"))
    return _write(zone_analytics_from(clean, zones), lake_root, "gold/zone_analytics")


def zone_analytics(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Gold: pickups, drop-offs and pickup fares per golden zone, zeros for unused zones.
    Written to the lake."""
    _, golden = golden_zones(spark, tables_dir)
    gold = zone_analytics_from(silver_trips(spark, tables_dir, lake_root), standardized_zones(golden))
    return _write(gold, _lake(spark, lake_root), "gold/zone_analytics")


def master_codes_from(trips: DataFrame, codes: DataFrame) -> DataFrame:
    observed = trips.select(F.explode(F.array(
        F.struct(F.lit("vendor").alias("code_type"), F.col("VendorID").cast("bigint")
                 .alias("code")),
        F.struct(F.lit("payment_type").alias("code_type"), F.col("payment_type")
                 .cast("bigint").alias("code")))).alias("_c")).select("_c.*") \
        .where(F.col("code").isNotNull())
    counts = observed.groupBy("code_type", "code").agg(F.count(F.lit(1)).alias("trip_count"))
    labels = codes.select("code_type", F.col("code").cast("bigint").alias("code"), "label")
    return counts.join(labels, ["code_type", "code"], "left") \
        .select("code_type", "code", "label", "trip_count")


def master_code_tables(spark: SparkSession, tables_dir: str,
                       lake_root: str | None = None) -> DataFrame:
    """Vendor and payment-type codes observed in trips, with labels and usage counts. Written
    to the lake as one master table for each."""
    root = _lake(spark, lake_root)
    codes = stored(master_codes_from(_trips(spark, tables_dir),
                                     read_table(spark, tables_dir, "trip_codes")), "codes")
    vendors = _write(codes.where(F.col("code_type") == "vendor"), root, "master/vendors")
    return vendors.unionByName(_write(codes.where(F.col("code_type") == "payment_type"), root,
                                      "master/payment_types"))


def borough_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver trips rolled up to the normalised borough of their golden zones."""
    clean = silver_trips(spark, tables_dir)
    zones = standardized_zones(golden_zones(spark, tables_dir)[1])
    borough_of = zones.groupBy("location_id").agg(
        F.min(normalize("borough")).alias("borough"))
    roles = clean.select(F.explode(F.array(
        F.struct(F.col("PULocationID").alias("location_id"), F.lit(1).alias("p"),
                 F.lit(0).alias("d"), F.col("fare_amount").alias("fare")),
        F.struct(F.col("DOLocationID").alias("location_id"), F.lit(0).alias("p"),
                 F.lit(1).alias("d"), F.lit(None).cast("double").alias("fare")),
    )).alias("_r")).select("_r.*")
    per_zone = roles.groupBy("location_id").agg(
        F.sum("p").alias("p"), F.sum("d").alias("d"), F.sum("fare").alias("fare"))
    return per_zone.join(borough_of, "location_id", "inner").groupBy("borough").agg(
        F.sum("p").cast("bigint").alias("pickups"), F.sum("d").cast("bigint").alias("dropoffs"),
        F.coalesce(F.sum("fare"), F.lit(0.0)).alias("pickup_fare"))


def trips_zone_at_pickup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with its pickup zone's details as they were at pickup time, so past reports stay
    the same when zones change. Zone ids are the trips' own."""
    periods = stored(zone_master_history(spark, tables_dir), "zone-history")
    return join_as_of(_trips(spark, tables_dir).select(*TRIP_COLUMNS), periods, "PULocationID",
                      "tpep_pickup_datetime", "LocationID",
                      {"pickup_borough": "Borough", "pickup_zone": "Zone",
                       "pickup_service_zone": "service_zone"})


def travel_times(trips: DataFrame) -> DataFrame:
    """Number of trips, exact median seconds and mean fare per pickup and drop-off zone. Trips are
    counted by duration first, so a pair that holds most trips is still a small group."""
    pair = ["pickup_id", "dropoff_id"]
    seconds = F.timestamp_diff("MICROSECOND", F.col("tpep_pickup_datetime"),
                               F.col("tpep_dropoff_datetime")) / F.lit(1_000_000)
    counts = stored(trips.groupBy(
        F.col("PULocationID").alias("pickup_id"), F.col("DOLocationID").alias("dropoff_id"),
        seconds.alias("seconds")).agg(F.count(F.lit(1)).alias("n"), F.sum("fare_amount").alias("fare")),
        "trip-durations")
    totals = counts.groupBy(*pair).agg(F.sum("n").alias("trips"), F.sum("fare").alias("fare"))
    return totals.join(exact_quantiles(counts, pair, "seconds", "n", {"median_seconds": 0.5}), pair).select(
        *pair, "trips", "median_seconds", (F.col("fare") / F.col("trips")).alias("avg_fare"))


def zone_travel_times(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Typical travel time and fare between every two golden zones that silver trips connect."""
    return travel_times(silver_trips(spark, tables_dir, lake_root))


def audit_fares(trips: DataFrame, since: str) -> DataFrame:
    """``trips`` picked up from ``since`` on with ``expected_fare`` and ``excess``, largest
    differences first. What a mile and a minute cost is learnt per rate code from earlier trips;
    codes that are unknown or rare there are priced like the most frequent one. Without earlier
    trips nothing is known, and 0 is expected."""
    minutes = F.timestamp_diff("MICROSECOND", F.col("tpep_pickup_datetime"),
                               F.col("tpep_dropoff_datetime")) / F.lit(60_000_000)
    start = ntz_literal(since)
    earlier = stored(trips.where(F.col("tpep_pickup_datetime") < start).select(
        "RatecodeID", "trip_distance", minutes.alias("minutes"), "fare_amount"), "earlier-fares")
    prices = robust_lines(earlier, "RatecodeID", ["trip_distance", "minutes"], "fare_amount")
    usual = prices.orderBy(F.desc("rows"), "RatecodeID").first()
    usual = F.array(*[F.lit(weight) for weight in (usual["weights"] if usual else [0.0] * 3)])
    price = F.coalesce("weights", usual)
    return (trips.where(F.col("tpep_pickup_datetime") >= start)
            .join(F.broadcast(prices.select("RatecodeID", "weights")), "RatecodeID", "left")
            .withColumn("expected_fare", price[0] + price[1] * F.col("trip_distance") + price[2] * minutes)
            .select(*TRIP_COLUMNS, "expected_fare", (F.col("fare_amount") - F.col("expected_fare")).alias("excess"))
            .orderBy(F.desc(F.abs("excess"))))


def trip_fare_audit(spark: SparkSession, tables_dir: str, since: str = "2024-02-22 00:00:00",
                    lake_root: str | None = None) -> DataFrame:
    """The newer silver trips with the fare expected for their distance, duration and rate code,
    to find misbilled ones."""
    return audit_fares(silver_trips(spark, tables_dir, lake_root), since)


def forecast_pickups(trips: DataFrame, zones: DataFrame, day: str, weeks: int = 4) -> DataFrame:
    """location_id, hour, pickups and forecast for every zone and hour of ``day``.

    The forecast is the usual number of trips a day, the median of the week before, times the
    share of that zone and hour in all trips of the ``weeks`` before. Later trips aren't used."""
    pickup, start = F.col("tpep_pickup_datetime"), ntz_literal(f"{day} 00:00:00")
    hours = stored(trips.where(
        (pickup >= start - F.make_dt_interval(days=F.lit(7 * weeks))) & (pickup < start + F.expr("INTERVAL 1 DAY")))
        .groupBy(F.col("PULocationID").alias("location_id"), F.hour(pickup).alias("hour"), F.to_date(pickup).alias("date"))
        .agg(F.count(F.lit(1)).alias("n")), "hourly-pickups")
    past, today = F.col("date") < F.lit(day).cast("date"), F.col("date") == F.lit(day).cast("date")
    level = hours.where(past & (F.col("date") >= F.date_sub(F.lit(day).cast("date"), 7))).groupBy("date").agg(
        F.sum("n").alias("trips")).agg(F.coalesce(F.median("trips"), F.lit(0.0))).first()[0]
    total = hours.where(past).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    counts = hours.groupBy("location_id", "hour").agg(
        F.sum(F.when(today, F.col("n"))).alias("pickups"), F.sum(F.when(past, F.col("n"))).alias("before"))
    every = zones.select("location_id").where(F.col("location_id").isNotNull()).distinct().select(
        "location_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return every.join(counts, ["location_id", "hour"], "left").select(
        "location_id", "hour", F.coalesce("pickups", F.lit(0)).alias("pickups"),
        (F.coalesce("before", F.lit(0)) * F.lit(level / max(total, 1))).alias("forecast"))


def zone_demand_forecast(spark: SparkSession, tables_dir: str, day: str = "2024-02-22",
                         lake_root: str | None = None) -> DataFrame:
    """The pickups to expect per golden zone and hour of ``day``, beside the actual ones."""
    zones = standardized_zones(golden_zones(spark, tables_dir)[1])
    return forecast_pickups(silver_trips(spark, tables_dir, lake_root), zones, day)


def trips_expire_rows(spark: SparkSession, tables_dir: str, as_of: str = "2024-03-01 00:00:00",
                      retention=30 * 86400) -> DataFrame:
    """Trips kept by a retention period (rows older than as_of - retention are dropped)."""
    return Q.expire_rows(_trips(spark, tables_dir), "tpep_pickup_datetime", as_of,
                         to_seconds(retention))


def trips_expire_columns(spark: SparkSession, tables_dir: str,
                         as_of: str = "2031-02-15 00:00:00", months: int = 84) -> DataFrame:
    """Seven-year columns of old trips set to null; zone ids are permanent."""
    return Q.expire_columns(_trips(spark, tables_dir), "tpep_pickup_datetime", as_of, months,
                            ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                             "fare_amount"])


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, non-null count and row count of every column of the six raw tables."""
    names = ["zone_lookup", "trips", "cgm_readings", "patients", "food_log", "trip_codes"]
    return profile_tables({n: read_table(spark, tables_dir, n) for n in names})


def trip_zone_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct pickup, drop-off and overall zone ids (HLL sketches)."""
    return X.approx_distinct_counts(_trips(spark, tables_dir),
                                    ["PULocationID", "DOLocationID"],
                                    ["pickup_ids", "dropoff_ids"], "any_ids")


def trip_fare_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per payment type."""
    return X.approx_quantiles(_trips(spark, tables_dir), "payment_type", "fare_amount",
                              [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def top_pickup_zones_approx(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k busiest pickup zones with their trip counts."""
    return X.heavy_hitters(_trips(spark, tables_dir), "PULocationID", k, "location_id",
                           "est_trips")


_TRIP_COLS = ", ".join(TRIP_COLUMNS)
_REKEYED_SELECT = ", ".join(
    "coalesce(p.golden_id, t.PULocationID) AS PULocationID" if c == "PULocationID" else
    "coalesce(d.golden_id, t.DOLocationID) AS DOLocationID" if c == "DOLocationID" else f"t.{c}"
    for c in TRIP_COLUMNS)

REKEYED_TRIPS_SQL = f"""
WITH walk AS ({ZONE_ID_CROSSWALK_SQL})
SELECT {_REKEYED_SELECT} FROM trips t
LEFT JOIN walk p ON p.source_id = t.PULocationID LEFT JOIN walk d ON d.source_id = t.DOLocationID
"""

_REKEYED_FLAGS_SQL = f"""
WITH r AS ({REKEYED_TRIPS_SQL}),
g AS (SELECT DISTINCT LocationID FROM ({GOLDEN_ZONES_SQL}))
SELECT r.*,
  coalesce(r.VendorID IN (SELECT code FROM trip_codes WHERE code_type = 'vendor'), false) AS v,
  coalesce(r.PULocationID IN (SELECT LocationID FROM g), false) AS pz,
  coalesce(r.DOLocationID IN (SELECT LocationID FROM g), false) AS dz,
  r.tpep_pickup_datetime IS NOT NULL AS pt,
  coalesce(r.tpep_dropoff_datetime > r.tpep_pickup_datetime, false) AS tord,
  coalesce(r.fare_amount >= 0, false) AS f
FROM r
"""

CLEANED_TRIPS_SQL = f"""
SELECT {_TRIP_COLS} FROM ({_REKEYED_FLAGS_SQL}) WHERE v AND pz AND dz AND pt AND tord AND f
"""

REJECTED_TRIPS_SQL = f"""
SELECT {_TRIP_COLS}, list_filter([CASE WHEN NOT v THEN 'vendor' END,
  CASE WHEN NOT pz THEN 'pickup_zone' END, CASE WHEN NOT dz THEN 'dropoff_zone' END,
  CASE WHEN NOT pt THEN 'pickup_time' END, CASE WHEN NOT tord THEN 'time_order' END,
  CASE WHEN NOT f THEN 'fare' END], lambda x: x IS NOT NULL) AS failed_rules
FROM ({_REKEYED_FLAGS_SQL}) WHERE NOT (v AND pz AND dz AND pt AND tord AND f)
"""

STANDARDIZED_ZONES_SQL = f"""
SELECT LocationID AS location_id, Zone AS zone_name, Borough AS borough, service_zone,
  100.0 * ((LocationID IS NOT NULL)::INT + (Borough IS NOT NULL)::INT + (Zone IS NOT NULL)::INT
           + (service_zone IS NOT NULL)::INT) / 4 AS completeness_score
FROM ({GOLDEN_ZONES_SQL})
"""

DAILY_METRICS_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trip_count,
  sum(fare_amount) AS total_fare, sum(fare_amount) / count(*) AS avg_fare
FROM ({CLEANED_TRIPS_SQL}) GROUP BY 1
"""

ZONE_ANALYTICS_SQL = f"""
WITH c AS ({CLEANED_TRIPS_SQL}),
z AS (SELECT DISTINCT location_id FROM ({STANDARDIZED_ZONES_SQL}) WHERE location_id IS NOT NULL)
SELECT z.location_id,
  (SELECT count(*) FROM c WHERE c.PULocationID = z.location_id) AS pickups,
  (SELECT count(*) FROM c WHERE c.DOLocationID = z.location_id) AS dropoffs,
  coalesce((SELECT sum(fare_amount) FROM c WHERE c.PULocationID = z.location_id), 0.0)
    AS pickup_fare
FROM z
"""

TRIPS_ZONE_AT_PICKUP_SQL = f"""
SELECT {', '.join(f't.{c}' for c in TRIP_COLUMNS)}, h.Borough AS pickup_borough, h.Zone AS pickup_zone,
  h.service_zone AS pickup_service_zone
FROM trips t LEFT JOIN ({ZONE_MASTER_HISTORY_SQL}) h ON h.LocationID = t.PULocationID
  AND t.tpep_pickup_datetime IS NOT NULL
  AND (h.valid_from IS NULL OR h.valid_from <= t.tpep_pickup_datetime)
  AND (h.valid_to IS NULL OR t.tpep_pickup_datetime < h.valid_to)
"""

ZONE_TRAVEL_TIMES_SQL = f"""
SELECT PULocationID AS pickup_id, DOLocationID AS dropoff_id, count(*) AS trips,
  quantile_cont(epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime), 0.5) AS median_seconds,
  avg(fare_amount) AS avg_fare
FROM ({CLEANED_TRIPS_SQL}) GROUP BY ALL
"""
