"""SentencePiece encoding and decoding by Unigram Viterbi over a double-array trie.

A text becomes the pieces of the vocabulary whose log scores add up highest. Spaces belong to
the piece that they begin; what no piece covers is written as the pieces of its UTF-8 bytes, so
decoding gives back every text exactly, also one that holds the space marker itself.

The trie is two arrays: from state ``s`` the byte ``c`` leads to ``base[s] + c`` if ``check`` there
names ``s``. All distinct words of a batch walk it at once, and the best paths through all of
them are found together, position by position.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from goldenlake.llm.arrays import bounded, joined
from goldenlake.sources.tables import read_table

MARKER = "▁"
MODEL = "piece_bpe_32k.model"
KNOWN = 400_000
# Added to each rank, which flattens the frequencies of the first few pieces.
FIRST_RANK = 10


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary: the bytes of each id, the trie, and the scores at the trie's states."""

    pieces: list[bytes]
    byte_ids: np.ndarray
    base: np.ndarray
    check: np.ndarray
    piece_at: np.ndarray
    scores: np.ndarray
    unknown: float


def double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(base, check, id at each state or -1) of a trie over ``words``; state 0 is the root."""
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for word, number in words.items():
        node = 0
        for byte in word:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ends.append(-1)
            node = children[node][byte]
        ends[node] = number
    size = 4 * len(children) + 1024
    base, check, at = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1)
    used = bytearray(size)
    # States with one successor fill gaps; those with more go where there is room for all.
    used[0], free, roomy, states = 1, 256, 256, [(0, 0)]
    for node, state in states:
        if not children[node]:
            continue
        first, others = min(children[node]), list(children[node])
        while used[free]:
            free += 1
        place = free if len(others) == 1 else roomy
        while any(used[place - first + byte] for byte in others):
            place += 1
        if len(others) > 1:
            roomy = place
        base[state] = place - first
        for byte, child in children[node].items():
            to = place - first + byte
            used[to], check[to], at[to] = 1, state, ends[child]
            states.append((child, to))
    return base, check, at


def rank_scores(ranks: np.ndarray) -> np.ndarray:
    """Log probabilities of pieces that are known by their ranks only, largest first. Merges are
    listed from the most frequent on, so by Zipf's law a piece is as likely as 1 / its rank."""
    place = np.empty(len(ranks))
    place[np.argsort(-ranks, kind="stable")] = np.arange(len(ranks)) + FIRST_RANK
    return -np.log(place) - np.log((1 / place).sum())


def load_pieces(model: str | bytes) -> PieceModel:
    """Read a SentencePiece model, given as a path or as its content. Its pieces need byte
    fallback; control and unused pieces are never produced. Scores that are all whole numbers are
    the merge ranks of a BPE vocabulary, and become log scores first."""
    source = SentencePieceProcessor(**{"model_proto" if isinstance(model, bytes) else
                                       "model_file": model})
    pieces, words, byte_ids = [], {}, np.zeros(256, np.int32)
    scores = np.zeros(source.get_piece_size())
    for number in range(source.get_piece_size()):
        piece = source.id_to_piece(number)
        if source.is_byte(number):
            pieces.append(bytes([int(piece[3:5], 16)]))
            byte_ids[pieces[-1][0]] = number
        elif source.is_control(number) or source.is_unknown(number) or source.is_unused(number):
            pieces.append(b"")
        else:
            pieces.append(piece.replace(MARKER, " ").encode())
            words[pieces[-1]] = number
            scores[number] = source.get_score(number)
    held = list(words.values())
    if (scores[held] == np.round(scores[held])).all():
        scores[held] = rank_scores(scores[held])
    known = scores[held] if words else np.zeros(1)
    return PieceModel(pieces, byte_ids, *double_array(words), scores, known.min() - 10)


def best_pieces(model: PieceModel, texts: list[bytes]) -> pa.ListArray:
    """The ids of the best segmentation of each text; of equally good ones, that whose last
    piece is the longest, and so on back to the beginning."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    text_end = np.repeat(ends, lengths)
    begin = np.flatnonzero((data & 0xC0) != 0x80)
    width = np.diff(np.append(begin, len(data)))
    arcs = [(begin, begin + width, np.full(len(begin), -1))]
    state, at, from_ = np.zeros(len(begin), np.int64), begin, begin
    while len(at):
        to = model.base[state] + data[at]
        found = model.check[to] == state
        found &= to > 0
        state, at, from_ = to[found], at[found] + 1, from_[found]
        piece = model.piece_at[state]
        ending = piece >= 0
        arcs.append((from_[ending], at[ending], piece[ending]))
        inside = at < text_end[from_]
        state, at, from_ = state[inside], at[inside], from_[inside]
    from_, to, piece = (np.concatenate(x) for x in zip(*arcs))
    known = np.zeros(len(data) + 1, bool)
    one = np.zeros(len(data) + 1, np.int64)
    one[begin] = begin + width
    single = (piece >= 0) & (to == one[from_])
    known[from_[single]] = True
    needed = (piece >= 0) | ~known[from_]
    from_, to, piece = from_[needed], to[needed], piece[needed]
    # Arcs by how far from the beginning of their text they end, then by end and start.
    far = to - np.repeat(starts, lengths)[from_] if len(to) else to
    order = np.argsort(to * (1 << 20) - np.minimum(to - from_, 1 << 19))
    order = order[np.argsort(far[order], kind="stable")]
    from_, to, piece, far = from_[order], to[order], piece[order], far[order]
    gain = np.where(piece >= 0, model.scores[piece], model.unknown)
    # Texts share positions with their neighbours' ends, so nodes are counted apart.
    apart = np.repeat(np.arange(len(texts)), lengths)
    source = from_ + apart[from_] if len(to) else from_
    target = to + apart[from_] if len(to) else to
    best = np.zeros(len(data) + len(texts) + 1)
    came, chosen = np.zeros(len(best), np.int64), np.full(len(best), -2)
    cuts = np.flatnonzero(np.diff(far, prepend=0, append=0 if not len(far) else far[-1] + 1))
    for low, high in zip(cuts, cuts[1:]):
        total = best[source[low:high]] + gain[low:high]
        node = target[low:high]
        first = np.flatnonzero(np.diff(node, prepend=-1))
        most = np.maximum.reduceat(total, first)
        winners = np.flatnonzero(total == np.repeat(most, np.diff(np.append(first, len(node)))))
        winners = winners[np.diff(node[winners], prepend=-1) != 0]
        best[node[winners]] = total[winners]
        came[node[winners]] = source[low:high][winners]
        chosen[node[winners]] = piece[low:high][winners]
    on_path = np.zeros(len(best), bool)
    origin = starts + np.arange(len(texts))
    node = ends + np.arange(len(texts))
    while len(node):
        going = node > origin
        node, origin = node[going], origin[going]
        on_path[node] = True
        node = came[node]
    path = np.flatnonzero(on_path)
    ids, begin = chosen[path], came[path]
    owner = np.searchsorted(ends + np.arange(len(texts)), path)
    # A character that no piece covers is as many ids as it has bytes.
    many = np.where(ids < 0, path - begin, 1)
    out = np.repeat(ids, many)
    step = np.arange(len(out)) - np.repeat(np.cumsum(many) - many, many)
    missing = out < 0
    out[missing] = model.byte_ids[data[(np.repeat(begin - owner, many) + step)[missing]]]
    per_text = np.bincount(owner, weights=many, minlength=len(texts)).astype(np.int64)
    return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(per_text))).astype(np.int32),
                                    pa.array(out.astype(np.int32)))


def _spaced_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """(codes, starts, distinct) of the words of each text, each with the spaces before it; text
    i is ``distinct[codes[starts[i]:starts[i + 1]]]``, joined, without its first space. No piece
    goes on over a space after another sign."""
    split = pc.split_pattern(pa.array(texts, pa.string()), " ")
    starts = split.offsets.to_numpy()
    coded = split.flatten().dictionary_encode()
    code = coded.indices.to_numpy()
    plain = coded.dictionary.to_pylist()
    filled = np.array([bool(word) for word in plain], bool)[code]
    filled[starts[1:] - 1] = True
    kept = np.flatnonzero(filled)
    spaces = np.diff(kept, prepend=-1)
    number, codes = np.unique(spaces * len(plain) + code[kept], return_inverse=True)
    distinct = [" " * (n // len(plain)) + plain[n % len(plain)] for n in number.tolist()]
    return codes, np.concatenate(([0], np.cumsum(filled)))[starts], distinct


class PieceEncoder:
    """Encodes texts with ``model``, and remembers up to ``KNOWN`` words between calls."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: list[str]) -> pa.ListArray:
        """Piece ids of each text, to which a space is put in front unless it is empty."""
        codes, starts, distinct = _spaced_words(texts) if texts else ([], [0], [])
        if len(self.place) > KNOWN:
            self._forget()
        new = [word for word in distinct if word not in self.place]
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
        self.ids = pa.concat_arrays([self.ids, best_pieces(self.model, [
            word.encode() for word in new])])
        at = np.array([self.place[word] for word in distinct], np.int64)
        found = joined(self.ids, at[codes], starts)
        return found if all(texts) else pa.array(
            [ids if text else [] for text, ids in zip(texts, found.to_pylist())], found.type)


def decoded(model: PieceModel, ids: pa.ListArray) -> list[str]:
    """The text of each list of ids. Ids of no piece count for nothing, and bytes that are no
    UTF-8 become replacement characters; neither comes from a ``PieceEncoder``."""
    pieces = pa.array(model.pieces, pa.binary())
    flat = pc.take(pieces, ids.flatten())
    parts = pa.ListArray.from_arrays(
        pc.subtract(ids.offsets, ids.offsets[0]), flat)
    whole = pc.binary_join(parts, pa.scalar(b"", pa.binary()))
    return [text.as_py().decode("utf-8", "replace").removeprefix(" ") for text in whole]


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, ``ids`` and ``exact`` for every row of ``docs`` (doc_id, text): the piece ids and
    whether decoding them gave back the text. Null and empty texts have no ids.

    ``model`` is a file on the driver; the executors get the loaded vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model))

    def encode(batches):
        encoder = PieceEncoder(shared.value)
        for batch in bounded(batches, "text"):
            texts = batch.column("text").to_pylist()
            ids = encoder(texts)
            exact = [a == b for a, b in zip(texts, decoded(shared.value, ids))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array(exact)],
                                             ["doc_id", "ids", "exact"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(
        "text", F.lit("")).alias("text")).mapInArrow(encode, "doc_id long, ids array<int>, exact boolean")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The piece ids of all ``documents`` with their number, and whether they decode exactly."""
    docs = read_table(spark, tables_dir, "documents")
    found = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return found.select("doc_id", F.size("ids").alias("n_pieces"), "ids", "exact")
