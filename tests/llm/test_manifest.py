"""The manifest against a plain recursive one, on rows made up for the test and a whole table."""

from hashlib import sha256
from zlib import crc32

import pytest

from goldenlake.llm.manifest import FIELDS, document_manifest, manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, node string"


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row, **changes):
    values = {**{field: row[field] for field in FIELDS}, **changes}
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values.values()])


def _tree(nodes):
    """(root, way of each node: its siblings before and after it on every level)."""
    ways, under, level = [[] for _ in nodes], [[i] for i in range(len(nodes))], nodes
    while len(level) > 1:
        runs = [range(i, min(i + 8, len(level))) for i in range(0, len(level), 8)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    ways[leaf].append(([level[j] for j in run if j < i], [level[j] for j in run if j > i]))
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        level = [_hash(*[level[i] for i in run]) for run in runs]
    return level[0], ways


def _expected(rows, changed):
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in langs:
        held = sorted((r for r in rows if r["lang"] == lang), key=lambda r: r["doc_id"])
        trees.append((held, *_tree([_leaf(r) for r in held])))
    root, above = _tree([subroot for _, subroot, _ in trees])
    found = []
    for (held, subroot, ways), rest in zip(trees, above):
        for row, way in zip(held, ways):
            folded = _leaf(row, **changed(row))
            for before, after in way + rest:
                folded = _hash(*before, folded, *after)
            proof = _hash(*[x for before, after in way + rest for x in before + after])
            found.append((row["doc_id"], _leaf(row), subroot, root, proof, folded, folded == root))
    return found


def _plain(row):
    if row["text"] is None or crc32(str(row["doc_id"]).encode()) % 3:
        return {}
    return {"text": "".join(c.lower() if "A" <= c <= "Z" else c for c in row["text"])}


def test_trees_of_any_size(spark):
    rows = [(i, None if i % 5 == 0 else "web", lang, i % 7 or None, text, "x")
            for lang, start, count in [(None, 0, 9), ("", 100, 1), ("de", 200, 8), ("en", 300, 75), ("é", 400, 2)]
            for i in range(start, start + count)
            for text in [[None, "", "Ünder ÀB", "Plain"][i % 4]]]
    docs = spark.createDataFrame(rows[::-1], SCHEMA)
    assert sorted(map(tuple, manifest(docs).collect())) == sorted(_expected(docs.collect(), lambda row: {}))


@pytest.mark.parametrize("rows", [[], [(7, "a", "en", 1, "A" * 100_000, "x")]])
def test_empty_table_and_lone_row(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert list(map(tuple, manifest(docs).collect())) == [
        (r.doc_id, _leaf(r), _leaf(r), _leaf(r), _hash(), _leaf(r), True) for r in docs.collect()]


def test_repeated_and_null_ids_are_leaves(spark):
    rows = [(1, "a", "en", 1, "x", "x")] * 2 + [(None, "a", "en", 1, "y", "x")]
    found = manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.doc_id or 0 for r in found) == [0, 1, 1]
    assert all(r.verified for r in found) and len({r.root for r in found}) == 1


def test_documents_table(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()
    found = sorted(map(tuple, document_manifest(spark, f"{data_root}/odd").collect()))
    assert found == sorted(_expected(rows, _plain))
    assert {True, False} == {row[-1] for row in found}
