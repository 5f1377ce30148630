"""Web archives in the compressed WARC form, with a dictionary for short records.

Every file begins with a skippable Zstandard frame that holds a dictionary, built from records of
that file. Each record after it is compressed on its own, so it can be read from its offset. Equal
payloads are stored once: later ones are ``revisit`` records that name the first.
"""

from __future__ import annotations

import hashlib
import itertools
import struct
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, functions as F

MIN_SHARED_BYTES = 100
DICTIONARY_BYTES = 1 << 16
# Records from which a file's dictionary is built: its first ones, up to this many bytes.
SAMPLE_BYTES = 2 << 20
FILE_BYTES = 64 << 20
DICTIONARY_FRAME = 0x184D2A5D
LEVEL = 3


def with_first_copies(pages: DataFrame, folder: str) -> DataFrame:
    """Take ``page_id``, ``url`` and ``html``; add ``payload_digest`` (SHA-256) and ``refers_to``.

    That is the smallest ``page_id`` whose payload is equal, or null for that page itself and for
    payloads under 100 bytes. Null html is empty.

    Digests of repeated payloads are stored in ``folder`` first: the join then has a shuffle of its
    own, in which Spark splits a payload that many pages share.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("payload_digest"))
    (hashed.where(F.octet_length(F.col("html")) >= MIN_SHARED_BYTES).groupBy("payload_digest")
     .agg(F.min("page_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
     .write.parquet(folder))
    return (hashed.join(pages.sparkSession.read.parquet(folder), "payload_digest", "left")
            .withColumn("refers_to", F.when(F.col("_first") != F.col("page_id"), F.col("_first"))).drop("_first"))


def _record(page_id: int, url: str | None, html: str | None, digest: str, refers_to: int | None) -> bytes:
    payload = (html or "").encode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    kind = ["WARC-Type: response"]
    if refers_to is None:
        block += payload
    else:
        kind = ["WARC-Type: revisit", f"WARC-Refers-To: <urn:page:{refers_to}>",
                "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    target = "".join((url or "about:blank").split())
    head = "\r\n".join(["WARC/1.1", *kind, f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Target-URI: {target}",
                        "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}",
                        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"])
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(sample: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from sample records; too few or too uniform ones serve as it is, uncoded."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, level=LEVEL)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(sample)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _write_file(records: Iterator[bytes], fs: pafs.FileSystem, path: str) -> int:
    """Write records until the file is full; returns how many."""
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    if not sample:
        return 0
    dictionary = _dictionary(sample)
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True)
    content = dictionary.as_bytes()
    with fs.open_output_stream(path) as out:
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        count = 0
        for record in itertools.chain(sample, records):
            out.write(compressor.compress(record))
            count += 1
            if count >= len(sample) and out.tell() >= FILE_BYTES:
                break
    return count


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) as ``*.warc.zst`` files into a shared folder.

    Returns the files: ``path``, ``records``. Each task names its files by its partition, so a
    repeated task replaces what it wrote before. ``page_id`` is an integer key; other columns are
    not stored. The folder may be any address that Arrow's file systems know, or a local path.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        fs, root = pafs.FileSystem.from_uri(folder)
        fs.create_dir(root, recursive=True)
        records = (_record(*row) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        part, n = TaskContext.get().partitionId(), 0
        while count := _write_file(records, fs, f"{root}/part-{part:05d}-{n:04d}.warc.zst"):
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/part-{part:05d}-{n:04d}.warc.zst", "records": count}])
            n += 1

    rows = with_first_copies(pages, f"{folder}-repeats").select(F.col("page_id").cast("long"), "url", "html", "payload_digest", F.col("refers_to").cast("long"))
    return rows.mapInArrow(write, "path string, records long")


def _read_file(path: str) -> Iterator[bytes]:
    """The uncompressed records of an archive, one after the other."""
    fs, name = pafs.FileSystem.from_uri(path)
    with fs.open_input_stream(name) as source:
        magic, size = struct.unpack("<II", source.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{path} doesn't begin with a dictionary")
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(source.read(size)))
        rest = b""
        decoder = reader.decompressobj()
        record: list[bytes] = []
        while data := rest or source.read(1 << 20):
            record.append(decoder.decompress(data))
            rest = b""
            if decoder.eof:
                rest = decoder.unused_data
                yield b"".join(record)
                decoder, record = reader.decompressobj(), []


def _headers(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def read_archives(files: DataFrame) -> DataFrame:
    """Read the records of the archives named by ``path``; payloads of revisits are null.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``,
    ``payload_bytes`` (of the full payload, also for revisits) and ``payload``. A stored payload
    that doesn't match its digest raises an error.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                for record in _read_file(path):
                    head, block = record.split(b"\r\n\r\n", 1)
                    warc = _headers(head)
                    http, payload = block[:-4].split(b"\r\n\r\n", 1)
                    kind, digest = warc["WARC-Type"], warc["WARC-Payload-Digest"].removeprefix("sha256:")
                    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{path}: the payload of {warc['WARC-Record-ID']} is damaged")
                    page, first = (int(x[len("<urn:page:"):-1]) if x else None
                                   for x in (warc["WARC-Record-ID"], warc.get("WARC-Refers-To")))
                    rows.append((page, warc["WARC-Target-URI"], kind, first, digest, int(_headers(http)["Content-Length"]),
                                 payload if kind == "response" else None))
                    size += len(record)
                    if size >= SAMPLE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return files.select("path").mapInArrow(read, "page_id long, url string, record_type string, refers_to long, "
                                                 "payload_digest string, payload_bytes long, payload binary")


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages into archives under ``folder`` and return the records read back from them."""
    spark = pages.sparkSession
    write_archives(pages, f"{folder}/archives").write.parquet(f"{folder}/files")
    files = spark.read.parquet(f"{folder}/files")
    return read_archives(files.repartition(max(files.count(), 1), "path"))
