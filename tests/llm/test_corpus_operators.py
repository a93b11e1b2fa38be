"""Operators on documents, against brute force, exact round trips or held-out accuracy, on small
rows that the tests make up, odd ones included."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from goldenlake.llm import (digests, line_runs, near_duplicates, packing, personal_data, pieces,
                            quality)

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sta") for b in ("ba", "der", "fin", "gol",
                                                                         "hum", "ten")]


def prose(seed, count):
    rng = random.Random(seed)
    return [rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(count)]


def frame(spark, rows):
    """Documents with an extra column whose name an operator might use itself."""
    return spark.createDataFrame([(*row, "kept") for row in rows],
                                 "doc_id long, text string, text_a string")


def test_near_duplicates(spark):
    base = prose(1, 200)
    near = [[*base[:i * 20], f"edit{i}", *base[i * 20 + 1:]] for i in range(9)]
    rows = [(1, " ".join(base)), (2, " ".join(base)), (3, " ".join(prose(2, 200)))]
    rows += [(10 + i, " ".join(words)) for i, words in enumerate(near)]
    # Half of the words are shared, which is no near-duplicate.
    rows += [(30, " ".join(base[:100] + prose(3, 100))), (40, ""), (41, ""), (42, None), (43, "a b"),
             (44, "A  b"), (45, " ".join(prose(4, 30_000))), (None, "x")]
    found = near_duplicates.near_duplicate_classes(frame(spark, rows)).collect()
    classes = {r.doc_id: r.class_id for r in found}
    assert len(found) == len(rows)
    assert classes == {**dict.fromkeys([1, 2, *range(10, 19)], 1), 3: 3, 30: 30, 40: 40, 41: 40,
                       42: 42, 43: 43, 44: 43, 45: 45, None: None}
    assert near_duplicates.near_duplicate_classes(frame(spark, rows[:0])).count() == 0


def test_signatures_estimate_the_similarity():
    texts = pa.array([" ".join(prose(1, 400)), " ".join(prose(1, 400)[:300] + prose(2, 100))])
    text, shingles, counts = near_duplicates.weighted_shingles(texts)
    marks = near_duplicates.prob_minhash(text, shingles, counts.astype(float), 2, 4000)
    one, two = (set(shingles[text == i]) for i in (0, 1))
    assert abs((marks[0] == marks[1]).mean() - len(one & two) / len(one | two)) < 0.04
    x, y = np.array([3., 1, 0, 2]), np.array([1., 1, 2, 0])
    brute = sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in range(4)) for i in (0, 1))
    assert near_duplicates.probability_jaccard(x, y, (x > 0) & (y > 0)) == pytest.approx(brute)


def test_line_runs(spark):
    a, b, c, long = (" ".join(prose(s, n)) for s, n in ((1, 20), (2, 20), (3, 20), (4, 60)))
    other = [" ".join(prose(s, 10)) for s in range(10, 20)]
    rows = [
        (1, "\n".join([other[0], a, b, c, other[1]])),
        (2, "\n".join([other[2], a.upper(), "", f"  {b}", c, other[3]])),
        (3, "\n".join([a, b, other[4]])),  # 40 words: too short a run
        (4, long), (5, long), (6, None), (7, ""), (8, "\n\n"), (9, "\n".join([long + " x"] * 3)),
        (4, long), (None, long)]
    out = {r.doc_id: r for r in line_runs.remove_repeated_lines(frame(spark, rows)).collect()}
    assert out[2].text == "\n".join([other[2], other[3]]) and len(out[2].removed) == 1
    assert out[5].text == "" and out[9].text == long + " x"
    for doc, text in rows:
        if doc not in (2, 5, 9):
            assert out[doc].text == text and out[doc].removed is None
        assert out[doc].text_a == "kept"
    assert line_runs.remove_repeated_lines(frame(spark, rows[:0])).count() == 0


def test_removed_runs_are_all_later_copies(spark):
    rng = random.Random(8)
    texts = {i: [rng.choice(["a", "b c", "d e f", "g", ""]) for _ in range(rng.randrange(25))] for i in range(60)}
    runs = {}
    for doc, lines in sorted(texts.items()):
        for start in range(len(lines)):
            for end in range(start, len(lines)):
                held = tuple(line for line in lines[start:end + 1] if line)
                if lines[start] and lines[end] and sum(len(line.split()) for line in held) >= 12:
                    runs.setdefault(held, []).append((doc, start, end))
    removed = {(doc, line) for places in runs.values() for doc, start, end in places[1:]
               for line in range(start, end + 1)}
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in texts.items()], "doc_id long, text string")
    found = line_runs.remove_repeated_lines(docs, min_words=12).collect()
    assert removed and {r.doc_id: r.text for r in found} == {doc: "\n".join(
        line for i, line in enumerate(lines) if (doc, i) not in removed) for doc, lines in texts.items()}


def test_quality_is_learnt(spark):
    rng = random.Random(3)
    good = [" ".join(prose(s, 80)) for s in range(150)]
    bad = [" ".join(f"{w}{rng.choice('#%&')}" for w in prose(s, 80)) for s in range(150)]
    rows = list(enumerate(good + bad)) + [(1000, None), (1001, ""), (1002, "\u3000")]
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 3] + [(5000, 1),
                                   (0, None)], "doc_id long, quality int")
    docs = frame(spark, rows)
    model = quality.fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs, model).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] > 0.5) == (i < 150) for i in range(0, 300, 3)]) > 0.95
    empty = quality.fit_quality(docs.limit(0), labels)
    assert {r.score for r in quality.quality_scores(docs, empty).collect()} == {0.5}


def test_fixed_spans_equal_plain_patterns():
    texts = ["a.b@c.de@f.gh x@y me@my-host.org.", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.4 1..2",
             "4111 1111 1111 1111, 4111-1111-1111-1112", "+1 (555) 010-0199 +12 +1+234567890 ",
             "@" * 50, "1" * 5000, "+1" + " " * 500]
    plain = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for text in texts:
        found = personal_data.fixed_spans(text)
        for kind, pattern in enumerate(plain):
            matches = [m for m in re.finditer(pattern, text)
                       if kind == 0 or all(int(p) <= 255 for p in m[0].split("."))]
            assert [s[1:] for s in found if s[0] == kind] == [m.span() for m in matches]
    assert [s for s in personal_data.fixed_spans(texts[2]) if s[0] == 2] == [(2, 0, 19)]
    assert [s[0] for s in personal_data.fixed_spans(texts[3])].count(3) == 2


def test_context_reveals_personal_data(spark):
    # Invented numbers for the test; the last is a phone number without its country code.
    rows = [(i, f"{' '.join(prose(i, 20))} please call +1 555 0100 {i:03d} {WORDS[i]}")
            for i in range(20)]
    rows += [(50, "please call 555 0199 123 now"), (51, "order number 555 0199 124 now"), (52, None)]
    docs = frame(spark, rows)
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in
             personal_data.personal_spans(docs).collect()}
    assert spans[50] == [(3, 12, 24)] and spans[51] == [] and spans[52] == []
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[50].text == "please call [phone] now" and masked[50].text_a == "kept"
    assert masked[51].text == rows[-2][1] and masked[52].text is None
    assert masked[3].text.endswith(f"call [phone] {WORDS[3]}")


def test_signs_and_labels_attached_to_personal_data_are_context(spark):
    # Addresses made up for the test; the last of each form has no domain that a pattern accepts.
    forms = ('{} <a href="mailto:{}">', "{} write to <{}>", "{} write to mail:{}")
    rows = [(10 * f + i, form.format(" ".join(prose(i, 9)), f"p{i}@host{f}.org"))
            for f, form in enumerate(forms) for i in range(6)]
    rows += [(100 + f, form.format("so", f"p{f}@intranet")) for f, form in enumerate(forms)]
    found = {r.doc_id: r for r in personal_data.personal_spans(frame(spark, rows)).collect()}
    for doc_id, text in rows[-3:]:
        start = text.index(f"p{doc_id - 100}@")
        assert [tuple(s) for s in found[doc_id].spans] == [(0, start, start + 11)]


def test_every_context_is_among_those_counted():
    # Made-up text with identifiers after signs, inside words and at the beginning.
    texts = ["", "a@b.org", "tel:+49 30 (0) 12", "Tel: +49 \u00fcber.x@y.org v1.2.3.4 -- ", "n\u00b0(030) 1"]
    patterns, places, _, starts = personal_data._contexts(texts)
    rows, at = zip(*((i, k) for i, text in enumerate(texts) for k, c in enumerate(text) if c != " "))
    found, some = personal_data._patterns_before(texts, np.array(rows), np.array(at))
    assert set(found[some]) <= set(patterns[places])
    assert not some[0] and all(some[k] for k, (i, n) in enumerate(zip(rows, at)) if i > 1 and n > 4)
    assert found[rows.index(2) + 4] != found[rows.index(2)]


def test_five_seeds_make_a_pattern_in_a_large_corpus(spark):
    # Invented numbers: 6 million different seeds elsewhere must not raise what a pattern needs.
    seeds = spark.range(6_000_000).selectExpr("id pattern", "id entity", "3 kind")
    text = "please call +1 555 0100 000 "
    (pattern,), _ = personal_data._patterns_before([text], np.array([0]), np.array([12]))
    few = spark.range(5).selectExpr(f"{pattern}L pattern", "-id - 1 entity", "3 kind")
    new = spark.range(1).selectExpr(f"{pattern}L pattern", "-9L entity", "-1 kind")
    mentions = seeds.union(few).union(new)
    docs = frame(spark, [(i, text) for i in range(6)])
    assert [tuple(r) for r in personal_data._sure_entities(docs, mentions).collect()] == [(-9, 3)]


def test_identifiers_found_by_context_reveal_others(spark):
    # Invented numbers. Each pair of words mostly introduces numbers of one group, and once each
    # of the next; only the first group has country codes.
    groups = [[f"{'+1 ' * (g == 0)}555 01{g}0 {i:03d}" for i in range(6)] for g in range(6)]
    texts = [f"{WORDS[g]} {WORDS[g + 9]} {number} so" for g in range(5)
             for number in groups[g] * 20 + groups[g + 1]]
    docs = frame(spark, list(enumerate(texts)))
    found = personal_data.personal_spans(docs).collect()
    assert len(found) == len(texts) and all([s.kind for s in r.spans] == [3] for r in found)


def test_pieces_are_the_best_and_decode_exactly():
    words = {w.encode(): i for i, w in enumerate((" a", "ab", "b", " ", "a", "abb", "c", "é"))}
    scores = np.array([-1.0, -2.5, -1.5, -2.0, -1.7, -3.2, -4.0, -1.0])
    names = [*words, *(bytes([b]) for b in range(256))]
    model = pieces.PieceModel(names, np.arange(8, 264), *pieces.double_array(words), scores, -15.0)

    def best(text):
        found = {0: (0.0, [])}
        for end in range(1, len(text) + 1):
            ways = []
            for start in range(end):
                piece = text[start:end].encode()
                if piece in words:
                    ways.append((found[start][0] + scores[words[piece]],
                                 found[start][1] + [words[piece]]))
                elif end == start + 1:
                    ways.append((found[start][0] - 15, found[start][1] + [b + 8 for b in piece]))
            found[end] = max(ways, key=lambda way: way[0])
        return found[len(text)][1]

    rng = random.Random(1)
    texts = ["".join(rng.choice("aabbcé x▁") for _ in range(rng.randrange(30))) for _ in range(300)]
    texts += ["", " ", "  a", "a" * 3000, "\n\t", "日本"]
    encoder = pieces.PieceEncoder(model)
    ids = encoder(texts)
    assert pieces.decoded(model, ids) == texts
    assert [x for t, x in zip(texts[:300], ids.to_pylist()) if t and x != best(" " + t)] == []


def test_fingerprints(spark):
    text = " ".join(prose(1, 300))
    rows = [(3, text), (1, text), (7, " ".join(prose(2, 300))), (8, None), (9, "é"), (5, "")]
    found = {r.doc_id: r for r in digests.edited_likeness(frame(spark, rows)).collect()}
    assert len(found) == len(rows)
    order = sorted(rows)
    for (doc, own), (_, following) in zip(order, order[1:] + order[:1]):
        own, half = own or "", len(own or "") // 2
        edited = own[:len(own) - half] + (following or "")[:half]
        assert found[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[doc].n_chars == len(own)
    assert found[1].near_next == 1 and found[1].fingerprint == found[3].fingerprint
    assert found[7].near_edited > 0.3 > found[9].near_next
    assert digests.edited_likeness(frame(spark, rows[:0])).count() == 0
    data = np.frombuffer(text.encode(), np.uint8)
    levels = digests.entropy_levels(data)
    for at in (0, 17, len(levels) - 1):
        share = np.unique(data[at:at + digests.FEATURE_BYTES], return_counts=True)[1] \
            / digests.FEATURE_BYTES
        exact = -(share * np.log2(share)).sum() / np.log2(digests.FEATURE_BYTES)
        assert abs(levels[at] - exact * digests.LEVELS) <= 1


def test_packing(spark):
    rows = [(i, " ".join(prose(i, 5 + 37 * i % 700))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " ".join(prose(9, 3000))), (103, "a <|endoftext|> b  c"),
             (101, "")]
    found = packing.pack_documents(frame(spark, rows)).toPandas()
    assert set(found.doc_id) == {doc for doc, _ in rows} and found.length.max() <= 2048
    assert (found[found.doc_id.isin([100, 101])].length == 1).all() and len(
        found[found.doc_id == 101]) == 2
    for _, group in found.sort_values("offset").groupby("sequence_id"):
        assert list(group.offset) == [0, *np.cumsum(group.length)[:-1]]
        assert group.length.sum() <= 2048
    cut = found[found.doc_id == 102].sort_values("piece")
    assert set(cut.length[1:]) == {2048} and list(cut.start[1:]) == list(np.cumsum(cut.length)[:-1])
    assert found.sequence_id.nunique() <= -(-found.length.sum() // 2048) + 1
    assert packing.pack_documents(frame(spark, rows[:0])).count() == 0
    fit = packing.BestFit(10, most_open=2)
    assert [fit.place(n) for n in (7, 6, 4, 8, 2, 9)] == [
        (0, 0), (1, 0), (1, 6), (2, 0), (2, 8), (3, 0)]
