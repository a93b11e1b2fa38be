"""Expected fares and demand, held against later trips and rows made up for the test."""

import bisect
import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from goldenlake.operators.fitting import robust_lines
from goldenlake.plans import glucose as G
from goldenlake.plans import trips as T


def test_wrong_rows_dont_spoil_an_estimate(spark):
    rows = [(code, float(i % 17), float(i % 5), 3 + code * (i % 17) + 0.5 * (i % 5) + (i % 3) * 0.01)
            for code in (1, 2) for i in range(300)]
    rows += [(1, 1.0, 1.0, 5000.0)] * 30 + [(3, 1.0, 1.0, 1.0), (None, 1.0, 1.0, 1.0), (1, None, 1.0, 1.0)]
    found = {r.code: r for r in robust_lines(
        spark.createDataFrame(rows, "code long, a double, b double, y double"), "code", ["a", "b"], "y").collect()}
    assert set(found) == {1, 2}
    for code, row in found.items():
        assert row.weights == pytest.approx([3.01, code, 0.5], abs=0.01)


def test_expected_fares_are_close_and_learnt_from_earlier_trips(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    found = T.trip_fare_audit(spark, tables_dir).collect()
    clean = T.silver_trips(spark, tables_dir)
    assert len(found) == clean.where("tpep_pickup_datetime >= timestamp_ntz'2024-02-22'").count() >= 500
    assert statistics.median(abs(r.excess) for r in found) <= 0.1 * statistics.median(r.fare_amount for r in found)
    assert [abs(r.excess) for r in found] == sorted((abs(r.excess) for r in found), reverse=True)
    alike = {}
    for r in found:
        key = r.trip_distance, r.RatecodeID, r.tpep_dropoff_datetime - r.tpep_pickup_datetime
        assert alike.setdefault(key, r.expected_fare) == r.expected_fare


def test_demand_forecast_beats_last_week(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    found = T.zone_demand_forecast(spark, tables_dir).collect()
    assert len({(r.location_id, r.hour) for r in found}) == len(found) and len(found) % 24 == 0
    day = dt.date(2024, 2, 15)
    week_before = {(r.PULocationID, r.hour): r["count"] for r in T.silver_trips(spark, tables_dir).where(
        F.to_date("tpep_pickup_datetime") == F.lit(day)).groupBy(
            "PULocationID", F.hour("tpep_pickup_datetime").alias("hour")).count().collect()}
    pickups = sum(r.pickups for r in found)
    assert pickups >= 500 and abs(sum(r.forecast for r in found) - pickups) <= 0.2 * pickups
    own = sum((r.forecast - r.pickups) ** 2 for r in found)
    assert own <= 0.7 * sum((week_before.get((r.location_id, r.hour), 0) - r.pickups) ** 2 for r in found)


def test_without_earlier_trips(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    assert {r.expected_fare for r in T.trip_fare_audit(spark, tables_dir, "1990-01-01 00:00:00").collect()} == {0.0}
    assert {r.forecast for r in T.zone_demand_forecast(spark, tables_dir, "1990-01-01").collect()} == {0.0}


def test_glucose_forecast_beats_no_change(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    found = G.glucose_forecast(spark, tables_dir).collect()
    readings = {(r.patientid, r.timeof): r.glucosevaluemgdl for r in G.cgm_readings_dedup(spark, tables_dir).where(
        "glucosevaluemgdl IS NOT NULL").collect()}
    split = dt.datetime(2024, 2, 15)
    assert {(r.patientid, r.timeof): r.glucose for r in found} == {k: v for k, v in readings.items() if k[1] >= split}
    times = {}
    for patient, time in sorted(readings):
        times.setdefault(patient, []).append(time)
    for r in found:
        own = times[r.patientid]
        at = bisect.bisect_left(own, r.timeof + dt.timedelta(minutes=30))
        later = at < len(own) and own[at] < r.timeof + dt.timedelta(minutes=40)
        assert r.actual == (readings[r.patientid, own[at]] if later else None) and r.forecast is not None
    known = [r for r in found if r.actual is not None]
    off = sum(abs(r.forecast - float(r.actual)) for r in known)
    assert len(known) >= 300 and off <= 0.88 * sum(abs(float(r.glucose - r.actual)) for r in known)


def test_later_glucose_changes_no_earlier_forecast(spark, data_root):
    readings = G.cgm_readings_dedup(spark, f"{data_root}/sf0.01").where("glucosevaluemgdl IS NOT NULL")
    split, cut = "2024-02-15 00:00:00", "timeof < timestamp_ntz'2024-02-20'"
    whole = {(r.patientid, r.timeof): r.forecast for r in G.forecast_glucose(readings, split).where(cut).collect()}
    part = {(r.patientid, r.timeof): r.forecast for r in G.forecast_glucose(readings.where(cut), split).collect()}
    assert whole == pytest.approx(part) and whole
    # Nothing is known before the first reading, so no change is expected.
    assert all(r.forecast == float(r.glucose) for r in G.forecast_glucose(readings, "1990-01-01 00:00:00").collect())
    assert G.forecast_glucose(readings.limit(0), split).isEmpty()
