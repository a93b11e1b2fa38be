"""Streams resumed after a stop give the batch results, with nothing lost or doubled."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from goldenlake.plans import glucose, trips
from goldenlake.streaming import cgm as cgm_stream
from goldenlake.streaming import trips as trip_stream
from tests.oracle import canonical


def split_into_files(table_path, folder, parts, sort_by=None):
    """Arrival files for the test: the table cut into ``parts`` consecutive slices."""
    table = pq.read_table(table_path)
    if sort_by:
        table = table.sort_by(sort_by)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def stage(names, upto, arrivals):
    import shutil
    for name in names[:upto]:
        target = f"{arrivals}/{name.rsplit('/', 1)[-1]}"
        shutil.copyfile(name, target)


def bag(df):
    from collections import Counter
    return Counter(tuple(canonical(v) for v in r) for r in df.collect())


def test_trip_streams_resume_without_loss_or_doubles(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    import os
    os.makedirs(f"{scratch}/parts")
    os.makedirs(f"{scratch}/arrivals")
    names = split_into_files(f"{tables_dir}/trips.parquet", f"{scratch}/parts", 4)
    source = (f"{scratch}/arrivals", "*.parquet")
    root = f"{scratch}/lake"
    stage(names, 2, f"{scratch}/arrivals")
    trip_stream.trips_stream_bronze(spark, tables_dir, root, source)
    trip_stream.trips_stream_daily_counts(spark, tables_dir, root, source)
    trip_stream.trips_stream_quality_counts(spark, tables_dir, root, source)
    stage(names, 4, f"{scratch}/arrivals")
    bronze = trip_stream.trips_stream_bronze(spark, tables_dir, root, source)
    daily = trip_stream.trips_stream_daily_counts(spark, tables_dir, root, source)
    quality = trip_stream.trips_stream_quality_counts(spark, tables_dir, root, source)
    batch = spark.read.parquet(f"{tables_dir}/trips.parquet")
    assert bag(bronze) == bag(batch)
    want_daily = batch.where(F.col("tpep_pickup_datetime").isNotNull()).groupBy(
        F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare_total"))
    assert bag(daily.select("pickup_date", "trips", F.round("fare_total", 6))) == \
        bag(want_daily.select("pickup_date", "trips", F.round("fare_total", 6)))
    assert bag(quality) == bag(trips.trip_quality_report(spark, tables_dir))


def test_cgm_streams_resume_and_match_batch_dedup(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.01"
    import os
    os.makedirs(f"{scratch}/parts")
    os.makedirs(f"{scratch}/arrivals")
    names = split_into_files(f"{tables_dir}/cgm_readings.parquet", f"{scratch}/parts", 5,
                             sort_by="uploaded_at")
    source = (f"{scratch}/arrivals", "*.parquet")
    root = f"{scratch}/stream"
    stage(names, 2, f"{scratch}/arrivals")
    cgm_stream.cgm_stream_patient_stats(spark, tables_dir, root, source)
    stage(names, 5, f"{scratch}/arrivals")
    stats = cgm_stream.cgm_stream_patient_stats(spark, tables_dir, root, source)
    deduped = cgm_stream.cgm_stream_dedup(spark, tables_dir, f"{scratch}/dedup-only", source)
    batch = glucose.first_uploaded_readings(spark.read.parquet(f"{tables_dir}/cgm_readings.parquet"))
    assert bag(deduped) == bag(batch)
    # Arriving in order of their uploads, no reading was written twice.
    assert spark.read.parquet(f"{scratch}/dedup-only/cgm_readings").count() == batch.count()
    from goldenlake.operators.analytics import value_stats
    want = batch.groupBy("patientid").agg(F.count("glucosevaluemgdl").alias("readings"),
                                          *value_stats("glucosevaluemgdl"))
    assert bag(stats) == bag(want)
