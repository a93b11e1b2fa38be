"""Web archives of individually compressed records that share a dictionary.

An archive is a ``.warc.zst`` file: a skippable frame with a Zstandard dictionary, built from
records all over the archive, then one frame per record. A reader can start at any record
once it has the dictionary. Records whose payload was stored before are revisits, which hold
headers only.

Archives are written by the executors into a folder that all of them reach, under names of
their own for every attempt of a task. The returned table lists those of the attempts that
succeeded, so files of lost executors are never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldenlake.llm.arrays import bounded
from goldenlake.session import new_run_dir, stored
from goldenlake.sources.tables import read_table

# Payloads from this size on are stored once.
REVISIT_BYTES = 1000
# Content of one archive, which its writer holds in memory.
ARCHIVE_BYTES = 128 << 20
SAMPLE_BYTES = 1 << 20
SAMPLE_RECORD_BYTES = 1 << 17
DICTIONARY_BYTES = 1 << 16
LEVEL = 3
# The first bytes of a skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "urn:goldenlake:page:"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record: an HTTP response, or for a revisit its headers alone."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
            + str(len(payload)).encode() + b"\r\n\r\n")
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%-._~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<{RECORD}{refers_to}>",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(sample: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on ``sample``; where that is too little to train on, its own bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=256, d=8)
    except (zstandard.ZstdError, ValueError):
        return zstandard.ZstdCompressionDict(b"".join(sample)[:DICTIONARY_BYTES],
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(records: Iterable[bytes], out: BinaryIO) -> None:
    """Write ``records`` to ``out`` behind a dictionary built from records all over the archive.

    They are held in memory until it is known, lightly compressed. No records make an empty file."""
    press, unpack = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()
    sizes, held = [], []
    for item in records:
        sizes.append(min(len(item), SAMPLE_RECORD_BYTES))
        held.append(press.compress(item))
    if not held:
        return
    step = max(1, round(sum(sizes) / SAMPLE_BYTES))
    words = _dictionary([unpack.decompress(item)[:SAMPLE_RECORD_BYTES] for item in held[::step]])
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(words)) + words.as_bytes())
    packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_checksum=True)
    for item in held:
        out.write(packer.compress(unpack.decompress(item)))


def read_archive(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, block) of every record, read as a stream."""
    start = source.read(8)
    words = None
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_FRAME:
        words = zstandard.ZstdCompressionDict(source.read(struct.unpack("<II", start)[1]))
    else:
        source.seek(0)
    unpacker = zstandard.ZstdDecompressor(dict_data=words)
    for item in _frames(source, unpacker):
        head, _, rest = item.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, rest[:int(fields["Content-Length"])]


def _frames(source: BinaryIO, unpacker: zstandard.ZstdDecompressor) -> Iterator[bytes]:
    """The content of each frame; short reads keep what is carried over to the next one small."""
    data = source.read(1 << 16)
    while data:
        frame, content = unpacker.decompressobj(), []
        while not frame.eof:
            if not data:
                raise EOFError("the archive ends within a record")
            content.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else source.read(1 << 16)
        yield b"".join(content)
        data = data or source.read(1 << 16)


def _write(folder: str, date: str):
    def write(batches):
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        rows = (row for batch in bounded(batches, "html") for row in batch.to_pylist())
        row = next(rows, None)
        while row is not None:
            name, count = f"{uuid.uuid4().hex}.warc.zst", 0

            def records():
                nonlocal row, count
                size = 0
                while row is not None and size < ARCHIVE_BYTES:
                    payload = (row["html"] or "").encode()
                    yield record(row["page_id"], row["url"], payload, row["refers_to"], date)
                    size, count = size + len(payload), count + 1
                    row = next(rows, None)

            with store.open_output_stream(f"{path}/{name}", compression=None) as out:
                write_archive(records(), out)
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [count]})
    return write


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) into archives under ``folder``, a path or URI that
    every executor reaches, and return them: archive, records.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one with the largest id is a
    response and the others revisit it. A null html is an empty payload, and a null url leaves
    its field out. Repeated rows are stored alike; an empty table makes no archive."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    large = (pages.where(F.octet_length("html") >= REVISIT_BYTES)
             .select("page_id", F.sha1("html").alias("digest")))
    latest = (large.groupBy("digest").agg(F.max("page_id").alias("refers_to"),
                                          F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1).drop("n"))
    revisits = stored(large.join(latest, "digest").where(F.col("page_id") < F.col("refers_to"))
                      .select("page_id", "refers_to").distinct(), "revisits")
    date = f"{date or datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    return stored(pages.join(revisits, "page_id", "left").mapInArrow(
        _write(folder, date), "archive string, records long"), "archives")


def _read(with_payload: bool):
    def numbered(value: str | None) -> int | None:
        number = (value or "").removeprefix(f"<{RECORD}").removesuffix(">")
        return int(number) if number else None

    def read(batches):
        for archive in (x for batch in batches for x in batch.column("archive").to_pylist()):
            store, path = fs.FileSystem.from_uri(archive)
            rows, size = [], 0
            with store.open_input_file(path) as source:
                for fields, block in read_archive(source):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    kind = fields["WARC-Type"]
                    if kind == "response":
                        digest, length = hashlib.sha1(payload).hexdigest(), len(payload)
                    else:
                        digest = base64.b32decode(
                            fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        length = int(head.rpartition(b": ")[2])
                    rows.append((numbered(fields["WARC-Record-ID"]), length, digest, kind,
                                 numbered(fields.get("WARC-Refers-To")),
                                 payload if with_payload and kind == "response" else None))
                    size += len(payload) * with_payload
                    if len(rows) == 10_000 or size > 1 << 24:
                        yield _batch(rows)
                        rows, size = [], 0
            yield _batch(rows)
    return read


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload", pa.binary())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of ``archives``: page_id, payload_bytes, payload_digest (hexadecimal SHA-1,
    of a response from its stored bytes), record_type, refers_to and, if wanted, the payload of
    responses."""
    return archives.select("archive").mapInArrow(
        _read(with_payload), "page_id long, payload_bytes long, payload_digest string, "
        "record_type string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all ``pages`` and read the archives back: one row per record."""
    archives = write_archives(read_table(spark, tables_dir, "pages"), new_run_dir(spark, "warc"))
    spread = archives.repartition(max(1, archives.count()))
    return read_archives(spread, with_payload=False).drop("payload")
