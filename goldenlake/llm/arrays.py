"""Working on Arrow batches of texts with numpy, in slices of bounded size."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 22
SLICE_ROWS = 1 << 14
# White space followed by what is no white space, or white space at the end. The separators
# U+001C to U+001F are white space to Python but to no tokenizer.
_SEGMENT = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


def bounded(batches: Iterable[pa.RecordBatch], column: str,
            max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``max_bytes`` of ``column``, so that the working
    arrays of a task stay small however long the texts are. One longer text is one slice."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False).astype(np.int64)
        start, total = 0, 0
        for i, size in enumerate(sizes):
            if i > start and (total + size > max_bytes or i - start >= SLICE_ROWS):
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < len(sizes):
            yield batch.slice(start)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def text_hashes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash per string, equal in every process. Each distinct string is hashed once."""
    coded = values.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(distinct, categorize=False) if len(distinct) else \
        np.zeros(0, np.uint64)
    return hashes[coded.indices.to_numpy(zero_copy_only=False)]


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased words between white space of all texts, one after another, and where
    each text's words begin (one entry more than texts). Null texts have no words."""
    texts = pc.utf8_trim_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    split = pc.utf8_split_whitespace(texts)
    starts = split.offsets.to_numpy() - split.offsets[0].as_py()
    flat = split.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    kept = np.concatenate(([0], np.cumsum(filled.to_numpy(zero_copy_only=False))))
    return flat.filter(filled), kept[starts]


def segments(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """(codes, starts, distinct): ``distinct[codes[starts[i]:starts[i + 1]]]``, joined, is text
    i. No token of the usual tokenizers reaches from one segment into the next, so each distinct
    segment needs to be encoded only once."""
    found = [_SEGMENT.findall(text) for text in texts]
    starts = np.concatenate(([0], np.cumsum([len(x) for x in found], dtype=np.int64)))
    number: dict[str, int] = {}
    codes = np.fromiter((number.setdefault(s, len(number)) for x in found for s in x),
                        np.int64, starts[-1])
    return codes, starts, list(number)


def joined(parts: pa.ListArray, codes: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """One list per text: the lists ``parts[codes]`` of its segments, one after another."""
    taken = parts.take(pa.array(codes))
    ends = np.concatenate(([0], np.cumsum(pc.list_value_length(taken).to_numpy(
        zero_copy_only=False), dtype=np.int64)))
    return pa.ListArray.from_arrays(ends[starts].astype(np.int32), taken.flatten())
