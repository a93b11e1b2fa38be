"""Loading waiting trips, with stops between all writes, and comparing versions of a table."""

from collections import Counter

import pytest

from goldenlake.plans import lake as L
from goldenlake.plans import trips as T
from goldenlake.sources import lake
from tests.oracle import canonical


class Stop(Exception):
    """Stands for a run that is killed; made up for the test."""


def bag(df):
    return Counter(tuple(canonical(v) for v in r) for r in df.collect())


def stop_at(patched, name, call):
    """Make call number ``call`` of the function ``name`` of versioned tables stop the run."""
    plain, left = getattr(lake, name), [call]

    def counted(*args, **kwargs):
        left[0] -= 1
        if not left[0]:
            raise Stop
        return plain(*args, **kwargs)

    patched.setattr(lake, name, counted)


def test_load_can_stop_anywhere_and_is_done_once(spark, data_root, scratch, monkeypatch):
    tables_dir = f"{data_root}/sf0.001"
    path = L.build_trip_versions(spark, tables_dir, scratch)
    tables = [f"{scratch}/{T.SILVER_CLEANED}", f"{scratch}/{T.SILVER_REJECTED}"]
    # After one of the first two tables, before their record, and before that of the load.
    for name, call, versions in (("stage_version", 2, [None, None, 2]), ("_write_record", 1, [None, None, 2]),
                                 ("_write_record", 2, [0, 0, 2])):
        with monkeypatch.context() as patched:
            stop_at(patched, name, call)
            with pytest.raises(Stop):
                L.load_waiting_trips(spark, tables_dir, scratch)
        assert [lake.current_version(spark, p) for p in [*tables, path]] == versions
    assert sum(lake.read_latest(spark, p).count() for p in tables) == 10

    report = {r.target: r for r in L.load_waiting_trips(spark, tables_dir, scratch).collect()}
    total = spark.read.parquet(f"{tables_dir}/trips.parquet").count()
    assert sum(r.rows_before for r in report.values()) == 10
    assert sum(r.rows_after for r in report.values()) == total
    assert all(r.rows_before + r.rows_added == r.rows_after for r in report.values())
    clean, rejected = T.split_clean_rejected(T.flagged_rekeyed_trips(spark, tables_dir))
    assert bag(lake.read_latest(spark, tables[0])) == bag(clean)
    assert bag(lake.read_latest(spark, tables[1])) == bag(rejected)
    assert lake.read_latest(spark, path).where("not processed").isEmpty()

    again = L.load_waiting_trips(spark, tables_dir, scratch).collect()
    assert {r.target: (r.rows_added, r.rows_after) for r in again} == {
        target: (0, r.rows_after) for target, r in report.items()}
    assert lake.current_version(spark, path) == 3
    # Gold tables of this lake come from what was loaded.
    gold = T.daily_metrics(spark, tables_dir, scratch)
    assert bag(gold) == bag(T.daily_metrics_from(clean))


def test_landing_that_stopped_before_its_commit_can_be_repeated(spark, data_root, scratch, monkeypatch):
    tables_dir = f"{data_root}/sf0.001"
    with monkeypatch.context() as patched:
        stop_at(patched, "_write_record", 1)
        with pytest.raises(Stop):
            L.ingest_bronze(spark, tables_dir, scratch)
    assert lake.current_version(spark, f"{scratch}/{L.BRONZE_TRIPS}") is None
    assert all(r.matched for r in L.ingest_bronze(spark, tables_dir, scratch).collect())
    with pytest.raises(lake.TableExistsError):
        L.ingest_bronze(spark, tables_dir, scratch)


def test_version_changes_are_signed_differences_of_bags(spark):
    old = spark.createDataFrame([(1, None), (1, None), (2, "a"), (3, "b"), (3, "b")], "id long, v string")
    new = spark.createDataFrame([(1, None), (2, "a"), (3, "b"), (3, "b"), (3, "b"), (4, None)],
                                "id long, v string")
    assert bag(L.version_changes(old, new)) == Counter(
        [(1, None, "removed", 1), (3, "b", "added", 1), (4, None, "added", 1)])
    assert bag(L.version_changes(new, old)) == Counter(
        [(1, None, "added", 1), (3, "b", "removed", 1), (4, None, "removed", 1)])
    assert L.version_changes(old, old).isEmpty()


def test_trip_version_changes(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    found = L.trips_version_changes(spark, tables_dir, lake_root=scratch).collect()
    copies = {(r.change, r.processed): 0 for r in found}
    for r in found:
        copies[r.change, r.processed] += r.copies
    assert copies == {("removed", False): 10, ("added", True): 10}
    with pytest.raises(ValueError):
        L.trips_version_changes(spark, tables_dir, 1, 9, scratch)
