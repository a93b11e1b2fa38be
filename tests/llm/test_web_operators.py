"""URL verdicts, archives and nearest neighbours on small rows that the tests make up."""

import hashlib
import io
import math
import struct

import numpy as np
from pyspark.sql import functions as F

from goldenlake.llm import neighbours, url_filter, warc
from goldenlake.session import stored


def test_url_verdicts(spark):
    urls = {1: "https://www.Example.ORG/en/200?x", 2: "http://a.com/fr/1", 3: "http://a.com/de/",
            4: "http://example.org/es/a/b#c", 5: "x://sub.example.org/en/17", 6: None, 7: "",
            8: "no scheme", 9: "http://notorg/", 10: "http://a.org", 11: "http://b.net/" + "q" * 9000}
    more = {100 + i: f"http://site{i}.com/{'fr/good' if i % 2 else 'de/pills'}{i}" for i in range(80)}
    more |= {300: "http://shop.net/pills", 301: "http://shop.net/good"}
    pages = spark.createDataFrame([(*x, "kept") for x in [*urls.items(), *more.items()]],
                                  "page_id long, url string, host string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert len(found) == len(urls) + len(more)
    assert {i: (r.host, r.path, r.rule) for i, r in found.items() if i < 11} == {
        1: ("www.example.org", "/en/200", "org/"), 2: ("a.com", "/fr/1", "com/fr/"),
        3: ("a.com", "/de/", "com/de/"), 4: ("example.org", "/es/a/b", "example.org/es/"),
        5: ("sub.example.org", "/en/17", "example.org/en/1"), 6: ("", "", None), 7: ("", "", None),
        8: ("", "", None), 9: ("notorg", "/", None), 10: ("a.org", "", None)}
    assert [found[i].verdict for i in range(1, 6)] == ["allow", "allow", "block", "block", "block"]
    assert found[300].verdict == "block" and found[301].verdict == "allow"
    assert {r.verdict for r in found.values()} == {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_characters_of_urls_are_never_broadcast(spark):
    # Few bytes on disk, but a row for each of its characters in the join with the models.
    urls = stored(spark.range(3000).select(
        F.col("id").alias("number"), F.concat(F.lit("http://a.com/" + "q" * 900), "id").alias("url")), "urls")
    models = stored(url_filter.language_models(urls.limit(20).select("url", F.lit(True).alias("accept"))), "models")
    scores = url_filter._scores(urls, models)
    assert scores.count() == 3000
    assert "Broadcast" not in scores._jdf.queryExecution().toString()


def test_urls_are_told_apart_by_long_strings_and_any_script(spark):
    # All three-letter sequences of the first two words on either side are the same.
    words = {"allow": ("kaxxlo", "mixxne", "книга"), "block": ("kaxxne", "mixxlo", "слоты")}
    rules = [url_filter.Rule(f"{verdict}.com", "/", verdict) for verdict in words]
    rows = [(f"{verdict} {word} {i}", f"http://{verdict}.com/{i}/{word}")
            for verdict in words for word in words[verdict] for i in range(40)]
    rows += [(word, f"http://shop.net/{word}") for verdict in words for word in words[verdict]]
    pages = spark.createDataFrame(rows, "page_id string, url string")
    score = {r.page_id: r.score for r in url_filter.judge_urls(pages, rules=rules).collect()}
    for good, bad in (("kaxxlo", "kaxxne"), ("mixxne", "mixxlo"), ("книга", "слоты")):
        assert score[good] > score[bad] + 0.05


def test_archives_round_trip(spark, scratch):
    page = "<p>größe</p>" * 200
    rows = [(1, "http://a/ü b\r\nX: y", page), (2, None, page), (5, "http://b", page), (3, "u", None),
            (4, "u", "short"), (6, "u", "short"), (7, "", "")]
    rows += [(100 + i, f"http://c/{i}", f"<html>{i * 'text '}{i}</html>") for i in range(200)]
    pages = spark.createDataFrame([(*r, 0) for r in rows],
                                  "page_id long, url string, html string, refers_to int")
    archives = warc.write_archives(pages, f"{scratch}/archives")
    assert sum(r.records for r in archives.collect()) == len(rows)
    found = {r.page_id: r for r in warc.read_archives(archives).collect()}
    for page_id, _, html in rows:
        data, r = (html or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = page_id in (1, 2)
        assert (r.record_type, r.refers_to) == (("revisit", 5) if revisit else ("response", None))
        assert r.payload == (None if revisit else data)
    empty = warc.write_archives(pages.limit(0), f"{scratch}/none")
    assert warc.read_archives(empty).count() == 0


def test_neighbours_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 32)  # so that cells and queries are split
    rng = np.random.default_rng(4)
    points = rng.normal(size=(600, 24)).astype(np.float32)
    points[50:90] = points[50]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(900, None), (1000, [0.0] * 24), (1001, [math.nan] * 24), (1100, [None] * 24), (1200, [1.0])]
    vectors = spark.createDataFrame([(*r, "kept") for r in rows + odd],
                                    "vec_id long, embedding array<float>, key string")
    asked = [0, 50, 60, 100, 200, 300, 400, 500, 900, 1000, 1100, 1200]
    found = neighbours.nearest_neighbours(vectors, vectors.where(vectors.vec_id.isin(asked)))
    got: dict = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == asked[:8]
    hits = 0
    for query, near in got.items():
        apart = np.sqrt(((points.astype(float) - points[query]) ** 2).sum(axis=1))
        apart[query] = np.inf
        want = np.lexsort((np.arange(600), apart))[:10]
        assert len(near) == 10 and np.allclose([s for _, s in near], apart[[i for i, _ in near]],
                                               rtol=0, atol=1e-12)
        hits += len({i for i, _ in near} & set(want))
        if query in (50, 60):
            assert [i for i, _ in near] == list(want)
    assert hits >= 0.9 * 10 * len(got)
    few = vectors.where("vec_id < 4")
    assert neighbours.nearest_neighbours(few, few).count() == 12
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_every_archive_has_a_dictionary_of_all_its_records():
    def written(records):
        out = io.BytesIO()
        warc.write_archive(iter(records), out)
        data = out.getvalue()
        assert struct.unpack("<I", data[:4])[0] == warc.DICTIONARY_FRAME
        blocks = [block for _, block in warc.read_archive(io.BytesIO(data))]
        assert all(block in item for block, item in zip(blocks, records)) and len(blocks) == len(records)
        return len(data) - struct.unpack("<I", data[4:8])[0]

    rng = np.random.default_rng(2)
    early, late = (rng.integers(33, 126, 3000, np.uint8).tobytes() for _ in range(2))
    pages = [warc.record(i, "u", b"%d " % i + (early if i < 800 else late), None, "now") for i in range(1600)]
    # Text that only later records share is in the dictionary too: each takes far less than itself.
    assert written(pages) < 1600 * 600
    assert written(pages[:1]) < 600
    assert written([warc.record(1, None, b"", None, "now")]) > 0
