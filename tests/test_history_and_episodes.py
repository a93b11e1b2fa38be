"""Periods, lookups of the past, source positions, quantiles and episodes on rows made up for the test."""

import datetime as dt
import os
import statistics

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from goldenlake.operators.episodes import episodes
from goldenlake.operators.history import join_as_of, validity_periods
from goldenlake.plans import glucose, trips, zones
from tests.oracle import assert_same_rows, connect

DAY = dt.datetime(2024, 2, 1)


def at(minutes):
    return DAY + dt.timedelta(minutes=minutes)


def test_periods_merge_unchanged_neighbours(spark):
    rows = [(1, "a", None, 0), (1, "a", at(0), 1), (1, "x", at(5), 2), (1, "b", at(5), 3), (1, None, at(9), 4),
            (1, None, at(10), 5), (1, "b", at(12), 6), (2, None, None, 7), (None, "n", at(1), 8)]
    versions = spark.createDataFrame(rows, "id long, name string, since timestamp_ntz, place long")
    found = validity_periods(versions, "id", "since", ["name"], F.col("place")).collect()
    assert sorted(map(tuple, found), key=repr) == sorted([
        (1, "a", None, at(5), False), (1, "b", at(5), at(9), False), (1, None, at(9), at(12), False),
        (1, "b", at(12), None, True), (2, None, None, None, True), (None, "n", at(1), None, True)], key=repr)


def test_busy_keys_are_looked_up_by_several_tasks(spark):
    periods = [(1, "old", None, at(10)), (1, "new", at(10), at(20)), (2, "only", at(5), None)]
    events = [(k, at(m) if m is not None else None) for k in (1, 2, 3, None) for m in (None, *range(0, 30, 3))]
    events += [(1, at(12))] * 200
    found = join_as_of(
        spark.createDataFrame(events, "id long, time timestamp_ntz"),
        spark.createDataFrame(periods, "zone long, name string, valid_from timestamp_ntz, valid_to timestamp_ntz"),
        "id", "time", "zone", {"held": "name"}, part_rows=20)
    expected = [(k, t, next((name for zone, name, start, end in periods if t and zone == k and (
        start is None or start <= t) and (end is None or t < end)), None)) for k, t in events]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "_part" in plan and "_copy" in plan


def test_source_positions_run_over_all_files(spark, data_root, scratch):
    whole = pq.read_table(f"{data_root}/sf0.001/zone_lookup.parquet")
    os.makedirs(f"{scratch}/zone_lookup.parquet")
    for part, start in enumerate(range(0, whole.num_rows, 100)):
        pq.write_table(whole.slice(start, 100), f"{scratch}/zone_lookup.parquet/part-{part:03d}.parquet")
    assert_same_rows(zones.zone_merge_sources(spark, scratch), connect(f"{data_root}/sf0.001"),
                     zones.ZONE_MERGE_SOURCES_SQL)


def test_medians_of_a_pair_that_holds_most_trips(spark):
    seconds = {(1, 2): [60, 61, 61, 300] * 100, (2, 1): [5, 7, 100], (3, 3): [9]}
    rows = [(a, b, DAY, DAY + dt.timedelta(seconds=s), 2.0) for (a, b), held in seconds.items() for s in held]
    found = trips.travel_times(spark.createDataFrame(
        rows, "PULocationID long, DOLocationID long, tpep_pickup_datetime timestamp_ntz, "
        "tpep_dropoff_datetime timestamp_ntz, fare_amount double")).collect()
    assert {(r.pickup_id, r.dropoff_id): tuple(r)[2:] for r in found} == {
        pair: (len(held), statistics.median(held), 2.0) for pair, held in seconds.items()}


def test_episodes_cross_days_and_end_at_gaps(spark):
    midnight = 24 * 60
    low = [midnight - 10, midnight - 5, midnight, midnight + 5, *range(midnight + 100, 3 * midnight + 100, 10),
           4 * midnight - 10, 4 * midnight + 6]
    rows = [(1, at(m), 60 + m % 7) for m in low] + [(1, at(midnight + 10), 80), (2, at(0), 50), (2, at(15), 69),
                                                     (2, at(31), 40), (3, at(0), 90)]
    found = episodes(spark.createDataFrame(rows, "id long, time timestamp_ntz, v long"), "id", "time", "v",
                     F.col("v") < 70, dt.timedelta(minutes=15)).collect()
    expected, held = [], sorted(rows)
    for before, row in zip([None, *held], held):
        if row[2] < 70:
            if before and before[0] == row[0] and before[2] < 70 and row[1] - before[1] <= dt.timedelta(minutes=15):
                last = expected[-1]
                expected[-1] = (*last[:2], row[1], last[3] + 1, min(last[4], row[2]))
            else:
                expected.append((row[0], row[1], row[1], 1, row[2]))
    assert sorted(map(tuple, found)) == expected


def test_rise_uses_the_edges_of_both_windows(spark, scratch):
    """Edges: exactly 30 minutes before counts, the meal's own time belongs to the peak, 2 hours don't."""
    readings = [(1, at(m), v, "t", DAY) for m, v in ((29, 10), (30, 100), (60, 130), (179, 150), (180, 400))]
    spark.createDataFrame(readings, "patientid long, timeof timestamp_ntz, glucosevaluemgdl int, transmitter_id "
                          "string, uploaded_at timestamp_ntz").withColumn(
        "glucosevaluemgdl", F.col("glucosevaluemgdl").cast("decimal(6,2)")).write.parquet(
            f"{scratch}/cgm_readings.parquet")
    meals = [(1, at(60), "Rice!"), (1, at(60), "Rice!"), (1, at(500), " rice"), (2, at(60), "tea"), (1, at(60), "?")]
    spark.createDataFrame(meals, "patientid long, timeof timestamp_ntz, logged_food string").write.parquet(
        f"{scratch}/food_log.parquet")
    assert list(map(tuple, glucose.food_glucose_response(spark, scratch).collect())) == [
        ("rice", 2, 1, 50.0), ("tea", 1, 0, None)]
