"""Lake, merge, link and stream jobs on tables that exist, are split, or were left half-way."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from goldenlake.operators.components import connected_components
from goldenlake.plans import glucose, lake as L, trips, zones
from goldenlake.sources import lake, merge
from goldenlake.sources.csv import read_csv, write_csv
from goldenlake.streaming import cgm as cgm_stream
from goldenlake.streaming import trips as trip_stream


def same(one, other):
    return one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.unionByName(spark.createDataFrame([(1000, 1000), (None, 5)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(301), 0), 1000: 1000}


def test_csv_keeps_fractions_and_line_breaks(spark, scratch):
    rows = [(1, "two\nlines", "a", None, dt.datetime(2024, 1, 2, 3, 4, 5, 678901)),
            (2, "x", "b", None, dt.datetime(2024, 1, 2, 3, 4, 5))]
    write_csv(spark.createDataFrame(rows, zones.ZONE_SCHEMA), f"{scratch}/z.csv")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/z.csv", zones.ZONE_SCHEMA).collect())) \
        == rows


def test_merge_keeps_its_bucket_count_and_ignores_unfinished_batches(spark, scratch):
    path = f"{scratch}/m"

    def feed(*rows):
        return spark.createDataFrame(rows, "id long, v string, seq long")

    merge.merge_into(feed((1, "a", 0), (2, "b", 1)), path, ["id"], F.col("seq"), buckets=4)
    merge.merge_into(feed((1, "c", 2)), path, ["id"], F.col("seq"), buckets=7)
    assert {tuple(r) for r in merge.read_table(spark, path, ["id", "v"]).collect()} == {
        (1, "c"), (2, "b")}
    # A run that stopped after its data was written and before its commit.
    feed((1, "lost", 9)).withColumn(merge.BUCKET, merge.bucket_of(["id"], 4)).write.partitionBy(
        merge.BUCKET).parquet(f"{path}/data/batch=2")
    assert merge.read_table(spark, path).where("v = 'lost'").count() == 0
    merge.merge_into(feed((3, "d", 3)), path, ["id"], F.col("seq"))
    assert {r.v for r in merge.read_table(spark, path).collect()} == {"c", "b", "d"}


def test_refused_landing_changes_nothing(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    lake.write_version(spark.range(3), f"{scratch}/{L.BRONZE_ZONES}", "2024-01-01 00:00:00",
                       create=True)
    before = sorted(os.walk(scratch))
    with pytest.raises(lake.TableExistsError):
        L.lake_bronze_ingest(spark, tables_dir, scratch)
    assert sorted(os.walk(scratch)) == before
    report = L.lake_bronze_ingest(spark, tables_dir, f"{scratch}/new").collect()
    assert len(report) == 2 and all(r.matched for r in report)


def test_snapshot_jobs_read_an_existing_table(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    times = ("2020-01-01 00:00:00", "2020-01-02 00:00:00", "2020-01-03 00:00:00")
    first = L.trips_snapshot_history(spark, tables_dir, 3, scratch, times).collect()
    assert [str(r.snapshot_ts) for r in first] == list(times[::-1])
    assert L.trips_snapshot_history(spark, tables_dir, 3, scratch).collect() == first
    assert "processed" not in L.trips_as_of_time(spark, tables_dir, times[0], scratch).columns
    assert "processed" in L.trips_as_of_version(spark, tables_dir, 1, scratch).columns
    assert L.trips_snapshot_latest(spark, tables_dir, scratch).where("processed").count() == 10
    columns = L.trips_snapshot_describe(spark, tables_dir, scratch).collect()
    assert columns[-1].column_name == "processed" and columns[-1].current_version == 2


def test_silver_and_gold_tables_are_written(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    clean = trips.trips_cleaned(spark, tables_dir, scratch)
    rejected = spark.read.parquet(f"{scratch}/silver/trips_rejected")
    total = spark.read.parquet(f"{tables_dir}/trips.parquet").count()
    n_clean = clean.count()
    assert n_clean + rejected.count() == total
    assert rejected.where(F.size("failed_rules") == 0).count() == 0
    for job, table in ((trips.daily_metrics, "gold/daily_metrics"),
                       (trips.zone_analytics, "gold/zone_analytics"),
                       (trips.zones_standardized, "silver/zones_standardized"),
                       (trips.trips_dedup_silver, "silver/trips_distinct")):
        assert same(job(spark, tables_dir, scratch), spark.read.parquet(f"{scratch}/{table}"))
    copies = spark.read.parquet(f"{scratch}/silver/trips_distinct").agg(F.sum("copies"))
    assert copies.first()[0] == n_clean
    boroughs = trips.borough_trip_summary(spark, tables_dir)
    assert boroughs.agg(F.sum("pickups")).first()[0] == n_clean
    codes = trips.master_code_tables(spark, tables_dir, scratch)
    assert {r.code_type for r in codes.collect()} == {"vendor", "payment_type"}


def test_rekeying_leaves_trips_where_they_are(spark, data_root):
    plan = trips.flagged_rekeyed_trips(spark, f"{data_root}/sf0.001")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "hashpartitioning(PULocationID" not in plan and "SortMergeJoin" not in plan


def test_streams_read_tables_that_are_folders(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    for name in ("trips", "cgm_readings"):
        os.makedirs(f"{scratch}/{name}.parquet")
        table = pq.read_table(f"{source}/{name}.parquet")
        half = table.num_rows // 2
        for part, rows in enumerate((table.slice(0, half), table.slice(half))):
            pq.write_table(rows, f"{scratch}/{name}.parquet/part-{part}.parquet")
    for name in ("zone_lookup", "trip_codes"):
        pq.write_table(pq.read_table(f"{source}/{name}.parquet"), f"{scratch}/{name}.parquet")
    assert same(trip_stream.trips_stream_bronze(spark, scratch),
                spark.read.parquet(f"{source}/trips.parquet"))
    failed = trip_stream.trips_stream_quality_counts(spark, scratch)
    assert same(failed, trips.trip_quality_report(spark, source))
    assert same(cgm_stream.cgm_stream_dedup(spark, scratch),
                glucose.cgm_readings_dedup(spark, source))


def test_time_in_range(spark, scratch):
    day = dt.datetime(2024, 2, 1)
    values = [70, 180, 69, 181, None]
    rows = [(1, day + dt.timedelta(hours=i), v, "t", day) for i, v in enumerate(values)]
    rows += [rows[0], (2, day, None, "t", day)]
    spark.createDataFrame(rows, "patientid long, timeof timestamp_ntz, glucosevaluemgdl int, "
                          "transmitter_id string, uploaded_at timestamp_ntz").withColumn(
        "glucosevaluemgdl", F.col("glucosevaluemgdl").cast("decimal(6,2)")).write.parquet(
            f"{scratch}/cgm_readings.parquet")
    found = {r.patientid: tuple(r)[2:] for r in glucose.glucose_time_in_range(
        spark, scratch).collect()}
    assert found == {1: (4, 0.5, 0.25, 0.25), 2: (0, None, None, None)}
