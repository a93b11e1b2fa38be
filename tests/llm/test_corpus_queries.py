"""The queries on corpus tables and every stage of the corpus pipeline, against plain Python, on
tables with odd rows. All texts, addresses and numbers are made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from goldenlake.llm import digests, packing, personal_data, quality, warc

WORDS = "river stone garden window market letter morning silver bridge paper winter music".split()


def sentence(rng, count):
    return " ".join(rng.choice(WORDS) for _ in range(count)).capitalize() + "."


def made_texts():
    rng = random.Random(4)
    texts = [None, "", "\n \n", "größe 😀 ß", "word " * 6000, "Same text.", "Same text.",
             "Write to a.b@example.org or +49 (30) 1234-5678, card 4111 1111 1111 1111.",
             "ip 10.0.0.1 not 999.1.1.1, 4111 1111 1111 1112, x@y, +1 23, z@q.example.com."]
    return texts + [" ".join(sentence(rng, 12) for _ in range(rng.randrange(1, 9))) if i % 3 else
                    f"BUY NOW!!! {i} $$$ click click click" for i in range(120)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = made_texts()
    spark.createDataFrame(
        [(3 * i + 1, t, None if i % 7 == 0 else "en", "web", None if t is None else len(t))
         for i, t in enumerate(texts)],
        "doc_id long, text string, lang string, source string, n_chars long"
    ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(3 * i + 1, int(i % 3 != 0), 0) for i in range(9, len(texts))],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    page = "<p>same page</p>" * 100
    htmls = [None, "", "small", "small", page, page, page, *[f"<html>{i} {'text ' * i}</html>" for i in range(300)]]
    spark.createDataFrame([(i, f"http://site/{i}", h) for i, h in enumerate(htmls)],
                          "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def documents(spark, tables):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def test_quality_query(spark, tables):
    found = quality.document_quality(spark, tables).collect()
    assert sorted(r.doc_id for r in found) == sorted(documents(spark, tables))
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)
    unseen = [r for r in found if r.held_out and r.doc_id > 27]
    right = sum(r.predicted == int((r.doc_id - 1) // 3 % 3 != 0) for r in unseen)
    assert len(unseen) > 15 and right >= 0.9 * len(unseen)


def plain_spans(text):
    """Spans of the fixed kinds, found one pattern at a time."""
    def luhn(digits):
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits))))
        return total % 10 == 0

    def digits(match):
        return re.sub("[^0-9]", "", match)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if valid(m[0])]
            for kind, (pattern, valid) in kinds.items()}


def test_personal_data_query(spark, tables):
    texts = documents(spark, tables)
    found = personal_data.document_personal_data(spark, tables).collect()
    assert len(found) == len(texts)
    for r in found:
        spans = plain_spans(texts[r.doc_id] or "")
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(len(s) for s in spans.values())
        joined = ",".join(s for kind in spans.values() for s in kind)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert set(filter(None, joined.split(","))) <= set(r.spans.split(","))
    assert sum(r.n_card for r in found) == 1 and sum(r.n_phone for r in found) == 1


def test_fingerprint_query(spark, tables):
    texts = {i: t or "" for i, t in sorted(documents(spark, tables).items())}
    ids = list(texts)
    found = {r.doc_id: r for r in digests.document_fingerprints(spark, tables).collect()}
    assert sorted(found) == ids
    for doc, following in zip(ids, [*ids[1:], ids[0]]):
        text, r = texts[doc], found[doc]
        half = len(text) // 2
        # The replaced part may be shorter, where the next document is.
        edited = text[:len(text) - half] + texts[following][:half]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    same = [found[i].fingerprint for i, t in texts.items() if t == "Same text."]
    assert len(same) == 2 and len(set(same)) == 1


def test_packing_query(spark, tables):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = {}, {}
    for r in packing.packed_documents(spark, tables).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    texts = documents(spark, tables)
    assert set(pieces) == set(texts)
    for doc, found in pieces.items():
        ids = [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 0]
        upto = 0
        for number, r in enumerate(sorted(found, key=lambda r: r.piece)):
            own = b"".join(i.to_bytes(4, "little") for i in ids[r.start:r.start + r.length])
            assert (r.piece, r.start, r.ids_crc32) == (number, upto, zlib.crc32(own))
            assert r.length == 2048 or number == 0
            upto += r.length
        assert upto == len(ids) and len(found) == -(-len(ids) // 2048)
    for places in sequences.values():
        upto = 0
        for offset, length in sorted(places):
            assert offset == upto
            upto += length
        assert upto <= 2048


def test_archive_query(spark, tables):
    found = {r.page_id: r for r in warc.archived_pages(spark, tables).collect()}
    pages = spark.read.parquet(f"{tables}/pages.parquet").collect()
    assert len(found) == len(pages)
    for page in pages:
        data, r = (page.html or "").encode(), found[page.page_id]
        latest = max(p.page_id for p in pages if (p.html or "") == (page.html or ""))
        revisit = len(data) >= 1000 and page.page_id != latest
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == (
            len(data), hashlib.sha1(data).hexdigest(), *(("revisit", latest) if revisit else ("response", None)))


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda stage: stage[0])
def test_pipeline_stages_on_odd_rows(spark, tables, stage):
    name, apply = stage
    docs = spark.read.parquet(f"{tables}/documents.parquet").selectExpr("*", "'kept' AS removed", "1 AS score")
    found = apply(spark, docs, tables)
    if name == "packing":
        assert {r.doc_id for r in found.collect()} == set(documents(spark, tables))
    else:
        assert found.columns == docs.columns
        rows, before = found.collect(), documents(spark, tables)
        assert {r.doc_id for r in rows} <= set(before) and {r.removed for r in rows} == {"kept"}
        if name != "personal-data":
            assert all(r.text == before[r.doc_id] for r in rows)
        if name == "near-dedup":
            assert sum(r.text == "Same text." for r in rows) == 1 and any(r.text is None for r in rows)
        if name == "personal-data":
            assert len(rows) == len(before)
            assert "Write to [email] or [phone], card [card]." in {r.text for r in rows}
    assert apply(spark, docs.limit(0), tables).count() == 0


def test_pipeline_keeps_repeated_passages_once(spark, tables):
    passage = "\n".join(f"line {i} of a passage that several documents hold in common" for i in range(8))
    docs = spark.createDataFrame([(1, f"first\n{passage}\nend"), (2, f"second\n{passage}"), (3, passage), (4, None)],
                                 "doc_id long, text string")
    found = corpus_pipeline.remove_repeated_passages(spark, docs, tables)
    assert {r.doc_id: r.text for r in found.collect()} == {1: f"first\n{passage}\nend", 2: "second", 4: None}
