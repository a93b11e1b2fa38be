"""Comparing blocks of documents gives the same classes as comparing all pairs."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from goldenlake.llm import near_duplicates as nd


def edited_copies(seed, count, most_edits):
    """One text and copies of it with up to ``most_edits`` other words; some repeat a passage."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    texts = []
    for _ in range(count):
        words = list(base)
        for _ in range(rng.randrange(most_edits + 1)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(500)}"
        texts.append(" ".join(words + words[:12] * rng.randrange(3)))
    return texts


def similarities(texts):
    shingles = nd._by_text(pa.array(texts))
    return {(i, j): nd._similarity(shingles[i], shingles[j])
            for i, j in combinations(range(len(texts)), 2)}


def joined_classes(count, links):
    classes = list(range(count))
    for a, b in links:
        low, high = sorted((classes[a], classes[b]))
        classes = [low if c == high else c for c in classes]
    return classes


def test_bounds_hold_and_are_exact_for_equal_counts():
    texts = edited_copies(1, 30, 6)
    exact = similarities(texts)
    shingles, together = nd._by_text(pa.array(texts)), nd.weighted_shingles(pa.array(texts))
    bounds = [nd.possible_similarities(one, together, len(texts)) for one in shingles]
    assert all(bounds[i][j] >= s - 1e-9 for (i, j), s in exact.items())
    plain = [i for i, (_, counts) in enumerate(shingles) if (counts == 1).all()]
    assert len(plain) > 3
    for i, j in combinations(plain, 2):
        assert bounds[i][j] == pytest.approx(exact[i, j])
    assert not nd.possible_similarities((np.zeros(0, np.uint64), np.zeros(0, int)), together, 30).any()


def test_blocks_join_what_all_pairs_join():
    texts = edited_copies(2, 40, 8) + ["", "one", "one two three four five six"]
    block = pa.StructArray.from_arrays(
        [pa.array(range(len(texts))), pa.array(range(len(texts))), pa.array(texts)],
        ["doc", "class", "text"])
    links = nd.block_links(block, block, 0.8)
    brute = [pair for pair, s in similarities(texts).items() if s >= 0.8]
    assert joined_classes(len(texts), links) == joined_classes(len(texts), brute)
    assert 0 < len(links) < len(texts) < len(brute)


def test_classes_of_a_large_group_with_borderline_texts(spark):
    texts = edited_copies(3, 150, 7) + edited_copies(4, 60, 5)
    # The search is probabilistic at 0.8 itself, so links there may be missed only by that.
    exact = similarities(texts)
    found = nd.near_duplicate_classes(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.class_id for r in sorted(found)] == joined_classes(
        len(texts), [pair for pair, s in exact.items() if s >= 0.8])
