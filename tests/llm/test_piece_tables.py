"""Piece encoding with a real vocabulary, and of tables with odd rows."""

import os

import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

from goldenlake.llm import pieces


def _model():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)


def test_common_words_are_whole_pieces(data_root):
    own = SentencePieceProcessor(model_file=_model())
    encode = pieces.PieceEncoder(pieces.load_pieces(_model()))
    for text in ("The weather was good", "They know the understanding of history"):
        assert encode([text]).to_pylist()[0] == own.encode(text)
    table = pq.read_table(f"{data_root}/sf0.001/documents.parquet", columns=["text"])
    texts = [text for text in table["text"].to_pylist() if text]
    found, expected = encode(texts).to_pylist(), own.encode(texts, num_threads=1)
    assert pieces.decoded(encode.model, encode(texts)) == texts
    assert 0.97 < sum(map(len, found)) / sum(map(len, expected)) < 1.02


def test_tables_with_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "a b", "x"), (3, "a b", "x"), (None, "ünï ▁\n", "x"),
            (5, "word " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = pieces.encode_texts(docs, _model()).collect()
    assert sorted((r.doc_id or 0, len(r.ids) > 0, r.exact) for r in found) == [
        (0, True, True), (1, False, True), (2, False, True), (3, True, True), (3, True, True), (5, True, True)]
    assert len({tuple(r.ids) for r in found if r.doc_id == 3}) == 1
    assert pieces.encode_texts(docs.limit(0), _model()).count() == 0
