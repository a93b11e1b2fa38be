"""Bringing silver trips up to date with new zone records."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from goldenlake.plans import lake as L
from goldenlake.plans import trips as T
from goldenlake.plans import zones as Z
from goldenlake.sources import lake
from tests.test_incremental_load import Stop, bag, stop_at


def zone_ids(records):
    return {r.source_id: r.golden_id for r in Z.golden_ids(records).collect()}


def plain_changes(trips, flags, before, now):
    """Classify trips one at a time."""
    found = Counter()
    for trip in trips:
        own = all(trip[f] for f in flags)
        states = []
        for ids in (before, now):
            zones = [trip.PULocationID, trip.DOLocationID]
            known = [z in ids for z in zones]
            states.append((own and all(known), [ids.get(z, z) for z in zones], known))
        (was, old, old_known), (is_now, new, new_known) = states
        found["released" if is_now and not was else "rekeyed" if was and is_now and old != new else
              "rejected_changed" if not is_now and (old, old_known) != (new, new_known) else "unchanged"] += 1
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_follow_the_zone_master(spark, data_root, scratch, monkeypatch, folder):
    tables_dir = f"{data_root}/{folder}"
    records = Z.zone_records(spark, tables_dir)
    older = records.where("updated_at IS NULL OR updated_at < timestamp_ntz'2023-07-01'")
    paths = [f"{scratch}/{table}" for table in (T.SILVER_CLEANED, T.SILVER_REJECTED)]

    first = {r.change: r.trips for r in L.sync_trips_with_zones(spark, tables_dir, older, scratch).collect()}
    trips = spark.read.parquet(f"{tables_dir}/trips.parquet")
    assert first == {"released": 0, "rekeyed": 0, "rejected_changed": 0, "unchanged": trips.count()}
    silver = lake.read_latest(spark, paths[0]).count()

    # A run that stops before its commit has changed nothing.
    with monkeypatch.context() as patched:
        stop_at(patched, "_write_record", 1)
        with pytest.raises(Stop):
            L.sync_trips_with_zones(spark, tables_dir, records, scratch)
    assert lake.read_latest(spark, paths[0]).count() == silver

    found = {r.change: r.trips for r in L.sync_trips_with_zones(spark, tables_dir, records, scratch).collect()}
    flagged = T.flag_own_values(trips, T.known_vendors(spark, tables_dir)).collect()
    flags = [f for f in T.RULE_FLAGS.values() if "zone" not in f]
    expected = plain_changes(flagged, flags, zone_ids(older), zone_ids(records))
    assert found == {change: expected[change] for change in L.ZONE_CHANGES}
    assert found["released"] == lake.read_latest(spark, paths[0]).count() - silver
    assert bag(lake.read_latest(spark, paths[0])) == bag(T.silver_trips(spark, tables_dir))
    assert bag(lake.read_latest(spark, paths[1])) == bag(T.trips_rejected(spark, tables_dir))

    again = {r.change: r.trips for r in L.sync_trips_with_zones(spark, tables_dir, records, scratch).collect()}
    assert again["unchanged"] == sum(found.values()) and lake.current_version(spark, paths[0]) == 1


def test_tables_made_with_unknown_zones_are_left_alone(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    T.trips_cleaned(spark, tables_dir, scratch)
    before = spark.read.parquet(f"{scratch}/{T.SILVER_CLEANED}").agg(F.count("*")).first()[0]
    with pytest.raises(lake.TableExistsError):
        L.sync_trips_with_zones(spark, tables_dir, Z.zone_records(spark, tables_dir), scratch)
    assert spark.read.parquet(f"{scratch}/{T.SILVER_CLEANED}").count() == before
