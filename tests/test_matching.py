"""Fuzzy matching, name-change scores and entity resolution against brute force."""

import difflib
import itertools

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from goldenlake.operators import matching
from goldenlake.operators.matching import fuzzy_candidates, fuzzy_matches
from goldenlake.plans import zones
from tests.oracle import connect


def brute_force_pairs(names, threshold=0.85):
    out = {}
    for a, b in itertools.combinations(names, 2):
        score = difflib.SequenceMatcher(None, a, b).ratio()
        if threshold <= score < 1:
            out[(a, b)] = round(score, 3)
    return out


def ordered_names(tables_dir):
    con = connect(tables_dir)
    rows = con.execute(f"""
        SELECT Zone, min(pos) AS first FROM (
          SELECT Zone, file_row_number AS pos FROM zone_lookup_rows) r
        JOIN ({zones.CLEANED_ZONE_MASTER_SQL.replace('SELECT LocationID, Borough, Zone, service_zone, updated_at FROM', 'SELECT Zone AS kept FROM')}) k
          ON r.Zone = k.kept
        GROUP BY Zone ORDER BY first""").fetchall()
    return [r[0] for r in rows]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fuzzy_matches_equal_brute_force(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    want = brute_force_pairs(ordered_names(tables_dir))
    got = {(r.left_name, r.right_name): r.score
           for r in zones.zone_fuzzy_matches(spark, tables_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_fuzzy_matches_are_exact_and_nearly_complete(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    want = brute_force_pairs(ordered_names(tables_dir))
    got = {(r.left_name, r.right_name): r.score
           for r in zones.zone_fuzzy_matches_approx(spark, tables_dir).collect()}
    assert all(want.get(k) == v for k, v in got.items())
    assert len(want) - len(got) <= 0.05 * len(want)


def test_blocking_keeps_every_match_of_random_names(spark):
    import random
    rng = random.Random(11)
    alphabet = "abcde fgh"
    base = ["".join(rng.choice(alphabet) for _ in range(rng.randint(3, 30))) for _ in range(60)]
    names = list(dict.fromkeys(base + [s[:-1] + "x" for s in base] + [s + "y" for s in base]))
    df = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "name string, ord int")
    candidates = {(r.left, r.right) for r in fuzzy_candidates(df, 0.85).collect()}
    assert set(brute_force_pairs(names)) <= candidates


def test_long_names_use_the_popular_character_rule(spark):
    left = "a" * 150 + "b" * 60
    right = "a" * 148 + "b" * 62
    df = spark.createDataFrame([(left, 0), (right, 1)], "name string, ord int")
    got = fuzzy_matches(df, 0.75).collect()
    expected = difflib.SequenceMatcher(None, left, right).ratio()
    assert [(r.left_name, r.right_name) for r in got] == (
        [(left, right)] if 0.75 <= expected < 1 else [])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_name_change_scores_equal_brute_force(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    con = connect(tables_dir)
    tokens = "('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None')"
    rows = con.execute(f"""
        SELECT DISTINCT LocationID, updated_at, Zone FROM zone_lookup
        WHERE updated_at IS NOT NULL AND Zone IS NOT NULL AND Zone NOT IN {tokens}
        ORDER BY LocationID, updated_at, Zone""").fetchall()
    want = set()
    for (id_a, _, zone_a), (id_b, ts_b, zone_b) in zip(rows, rows[1:]):
        if id_a == id_b and zone_a != zone_b:
            want.add((id_b, zone_a, zone_b, ts_b.isoformat(),
                      round(difflib.SequenceMatcher(None, zone_a, zone_b).ratio(), 12)))
    got = {(r.location_id, r.old_zone, r.new_zone, r.changed_at.isoformat(), round(r.score, 12))
           for r in zones.zone_name_change_scores(spark, tables_dir).collect()}
    assert got == want


def union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_entity_components_equal_union_find(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    keyed = zones.keyed_zones(spark, tables_dir).select("LocationID", "match_key").collect()
    pairs = [(r.LocationID, r.LocationID) for r in keyed]
    by_key = {}
    for r in keyed:
        if r.match_key != "|":
            by_key.setdefault(r.match_key, []).append(r.LocationID)
    for ids in by_key.values():
        pairs += [(ids[0], other) for other in ids[1:]]
    comp = union_find_components(pairs)
    sizes = {}
    for node, root in comp.items():
        sizes[root] = sizes.get(root, 0) + 1
    want = {(n, r, sizes[r]) for n, r in comp.items()}
    got = {(r.location_id, r.entity_id, r.entity_ids)
           for r in zones.zone_entity_components(spark, tables_dir).collect()}
    assert got == want


def test_pairs_of_a_busy_key_are_spread_and_meet_once(spark, monkeypatch):
    monkeypatch.setattr(matching, "PAIR_ROWS", 10)
    rows = [(1, i) for i in range(95)] + [(2, i) for i in range(7)]
    keyed = spark.createDataFrame(rows, "match_key long, id long").withColumn("_lone_file", F.lit(None))
    found = matching.duplicate_id_pairs(keyed, "id").collect()
    assert sorted((r.match_key, r.left_id, r.right_id) for r in found) == sorted(
        (k, a, b) for k, a in rows for j, b in rows if j == k and a < b)
    left, _ = matching.pair_sides(keyed.select("match_key", "id"), ["match_key"], "id")
    sizes = left.groupBy("match_key", "_cell").count().where("match_key = 1").collect()
    assert len(sizes) > 50 and max(r["count"] for r in sizes) < 30


def test_blocks_lose_no_fuzzy_match(spark, data_root, monkeypatch):
    names = zones.fuzzy_names(spark, f"{data_root}/sf0.001")
    whole = sorted(map(tuple, fuzzy_matches(names).collect()))
    monkeypatch.setattr(matching, "PAIR_ROWS", 3)
    monkeypatch.setattr(matching, "BLOCK_NAMES", 3)
    assert sorted(map(tuple, fuzzy_matches(names).collect())) == whole and whole


@pytest.mark.parametrize("candidates", [matching.fuzzy_candidates, matching.hashed_candidates])
def test_names_of_the_same_syllables_are_no_candidates(spark, candidates):
    syllables = ["ash", "bel", "cor", "dun", "elm", "fen", "gal", "har", "kes", "mar"]
    names = ["".join(s) + " Gardens West" for s in itertools.product(syllables, repeat=3)] + ["x" * 70, "x" * 71]
    df = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "name string, ord int")
    want = set(brute_force_pairs(names))
    found = [(r.left, r.right) for r in candidates(df, 0.85).collect()]
    assert len(found) == len(set(found)) < 1.2 * len(want)
    assert len(want & set(found)) >= (1 if candidates is matching.fuzzy_candidates else 0.95) * len(want)
