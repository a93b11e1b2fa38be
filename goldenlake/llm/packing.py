"""Packing documents into training sequences by bounded-space online best-fit.

Texts become token ids, each document closed by an end mark. Only a document longer than a
sequence is cut. Pieces then go, one after another, into the open sequence whose free space
they fill best. The open sequences are kept by their free space, with one bit for each amount
that occurs, so finding the best is a shift and a lowest set bit. There is a fixed number of
open sequences; when a further one is needed, the fullest is closed.
"""

from __future__ import annotations

import base64
import os
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from goldenlake.llm.arrays import bounded, joined, segments
from goldenlake.session import stored
from goldenlake.sources.tables import read_table

LENGTH = 2048
END = 0
OPEN = 1 << 16
PIECES_PER_TASK = 100_000
# How the vocabulary's tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TextEncoder:
    """Token ids of texts under ``<name>.json``, found by way of the same vocabulary's rank file
    ``<name>.tiktoken``, which is several times faster."""

    def __init__(self, folder: str, name: str):
        self.whole = Tokenizer.from_file(os.path.join(folder, f"{name}.json"))
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks,
                                      special_tokens={})

    def __call__(self, texts: list[str]) -> pa.ListArray:
        """Ids of each text. A text with a special token's name holds that token."""
        special = [any(s in text for s in self.special) for text in texts]
        codes, starts, distinct = segments(
            ["" if odd else text for odd, text in zip(special, texts)])
        ids = pa.array([self.fast.encode_ordinary(s) for s in distinct], pa.list_(pa.uint32()))
        found = joined(ids, codes, starts)
        if any(special):
            found = pa.array([self.whole.encode(text, add_special_tokens=False).ids
                              if odd else found[i].as_py()
                              for i, (odd, text) in enumerate(zip(special, texts))], ids.type)
        return found


def _pieces(folder: str, name: str):
    """A row per piece of at most ``LENGTH`` ids: its document, number, place and checksum."""
    def cut(batches):
        encoder = TextEncoder(folder, name)
        for batch in bounded(batches, "text"):
            found = encoder(batch.column("text").to_pylist())
            ids, ends = found.values.to_numpy(), found.offsets.to_numpy()
            rows = []
            for doc, start, end in zip(batch.column("doc_id").to_pylist(), ends, ends[1:]):
                own = np.append(ids[start:end], END).astype("<u4")
                at = 0
                for number, stop in enumerate(range((len(own) - 1) % LENGTH + 1, len(own) + 1,
                                                    LENGTH)):
                    rows.append((doc, number, at, stop - at, zlib.crc32(own[at:stop])))
                    at = stop
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
    return cut


class BestFit:
    """Open sequences by free space; ``place`` puts a piece and says where it went."""

    def __init__(self, length: int = LENGTH, most_open: int = OPEN):
        self.length, self.most_open = length, most_open
        self.bits, self.open, self.count = 0, 0, 0
        self.by_space: list[list[int]] = [[] for _ in range(length + 1)]

    def _taken(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.bits &= ~(1 << space)
        self.open -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """(sequence, offset) of a piece of ``size`` tokens."""
        fitting = self.bits >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            sequence = self._taken(space)
        else:
            sequence, space = self.count, self.length
            self.count += 1
        if space > size:
            if self.open == self.most_open:
                self._taken((self.bits & -self.bits).bit_length() - 1)
            self.by_space[space - size].append(sequence)
            self.bits |= 1 << (space - size)
            self.open += 1
        return sequence, self.length - space


def _packed(batches):
    fit, base = BestFit(), TaskContext.get().partitionId() << 40
    for batch in batches:
        placed = [fit.place(size) for size in batch.column("length").to_pylist()]
        sequence, offset = (np.array(x, np.int64) for x in zip(*placed)) if placed else (
            np.zeros(0, np.int64),) * 2
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(sequence + base), pa.array(offset)],
            [*batch.schema.names, "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizers: str | None = None,
                   name: str = "byte_bpe_50k") -> DataFrame:
    """A row per piece of ``docs`` (doc_id, text): doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.

    ``tokenizers`` is the folder of vocabulary files on every executor, by default the one that
    TOKENIZER_DIR names. A null text is empty, which is one token; of a document that is cut,
    only the first piece can be shorter than a sequence. Every row counts as a document, also a
    repeated one. Long pieces are packed first, which leaves the short ones to fill gaps."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = stored(docs.mapInArrow(_pieces(tokenizers or os.environ["TOKENIZER_DIR"], name),
                                    schema), "pieces")
    tasks = -(-pieces.count() // PIECES_PER_TASK) or 1
    dealt = pieces.repartition(tasks, F.xxhash64("doc_id", "piece", "ids_crc32"))
    return (dealt.sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32")
            .mapInArrow(_packed, f"{schema}, sequence_id long, offset long"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
