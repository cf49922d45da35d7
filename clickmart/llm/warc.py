"""WARC archives of web pages: writing, and reading in parallel byte ranges.

Each record is a gzip member of its own, so an archive can be read from any
point. A reading task takes a byte range, looks for gzip's magic number, accepts
a place only if what is compressed there begins like a WARC record, and owns the
records that begin inside its range, including one that ends beyond it.
"""

from __future__ import annotations

import base64
import gzip
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.sources.stores import open_store

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 16 << 20
CHUNK = 1 << 16
REVISIT_FROM = 1000
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("record_type string, record_id string, refers_to string, target_uri string, "
                 "payload_digest string, payload_length bigint, payload binary")


def record(page_id: object, url: str | None, payload: bytes, original: object, sha1: bytes,
           date: str) -> bytes:
    """One WARC record; a revisit of page ``original`` if that is given."""
    revisit = original is not None
    block = HTTP_HEAD + (b"" if revisit else payload)
    name = lambda i: f"<urn:page:{'' if i is None else quote(str(i))}>"
    head = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", name(page_id)),
            ("WARC-Date", date),
            ("WARC-Target-URI", quote(url or "about:blank", safe="/:?#[]@!$&'()*+,;=%~")),
            ("WARC-Payload-Digest", "sha1:" + base64.b32encode(sha1).decode()),
            *([("WARC-Refers-To", name(original)), ("WARC-Profile", PROFILE)] if revisit else []),
            ("X-Payload-Length", str(len(payload))),
            ("Content-Type", "application/http; msgtype=response"),
            ("Content-Length", str(len(block)))]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    return text.encode() + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per row of ``pages`` to archives in the new folder ``path``.

    Of records with equal payloads of ``REVISIT_FROM`` bytes or more, the one with
    the largest id holds the payload and the others revisit it; rows that repeat
    that id hold it as well. NULL html is an empty payload; a NULL url becomes
    ``about:blank``. Spark's text writer commits the files, so lost tasks leave no
    half archives. It ends each record with a zero byte, which is the last byte of
    any gzip member of under 16 MB; after longer ones it is padding that gzip allows.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        html.alias("html"), F.sha2(html, 256).alias("digest"))
    originals = (rows.filter(F.octet_length("html") >= REVISIT_FROM)
                 .groupBy("digest").agg(F.max("id").alias("original")))
    joined = rows.join(originals, "digest", "left").select(
        "id", "url", "html", F.unhex(F.sha1("html")).alias("sha1"),
        F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original")).alias("original"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            members = []
            for i, url, payload, sha1, original in zip(*(c.to_pylist() for c in b.columns)):
                member = gzip.compress(record(i, url, payload, original, sha1, date), 6, mtime=0)
                members.append(member[:-1] if member[-1] == 0 else member)
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])
    (joined.mapInArrow(run, "value binary").select(F.col("value").cast("string").alias("value"))
     .write.option("lineSep", "\0").option("compression", "none").text(path))
    name_archives(pages.sparkSession, path)


def name_archives(spark: SparkSession, path: str) -> None:
    """Give the text files just written to ``path`` the ending that other tools expect."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def rename(file: object) -> None:
        name = file.getName()
        if name.endswith(".txt"):
            store.rename(file, file.getParent().suffix(f"/{name[:-4]}.warc.gz"))
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(rename, [s.getPath() for s in store.listStatus(folder)]))


def open_file(uri: str) -> tuple[pa.NativeFile, int]:
    """A file in any store that Arrow reads, and its size."""
    store, path = open_store(uri)
    file = store.open_input_file(path)
    return file, file.size()


def find_magic(file: pa.NativeFile, at: int, end: int) -> int | None:
    """The first gzip magic number that begins in [at, end)."""
    while at < end:
        data = file.read_at(min(CHUNK, end - at) + len(MAGIC) - 1, at)
        found = data.find(MAGIC)
        if found >= 0:
            return at + found
        at += CHUNK
    return None


def read_member(file: pa.NativeFile, at: int, size: int) -> tuple[bytes, int] | None:
    """The WARC record compressed at ``at`` and where it ends, or None if there is none."""
    inflate, parts, start = zlib.decompressobj(31), [], b""
    while at < size:
        data = file.read_at(CHUNK, at)
        at += len(data)
        try:
            parts.append(inflate.decompress(data))
        except zlib.error:
            return None
        if len(start) < 5:
            start = b"".join(parts)[:5]
            if not b"WARC/".startswith(start):
                return None
        if inflate.eof:
            return (b"".join(parts), at - len(inflate.unused_data)) if len(start) == 5 else None
    return None


def records_in(file: pa.NativeFile, size: int, start: int, end: int) -> Iterator[bytes]:
    """Records that begin in [start, end)."""
    at = find_magic(file, start, end)
    while at is not None:
        member = read_member(file, at, size)
        if member:
            yield member[0]
        at = find_magic(file, member[1] if member else at + 1, end)


def hex_digest(digest: str | None) -> str | None:
    """A ``sha1:`` digest in hexadecimal; any other as it is."""
    name, _, value = (digest or "").partition(":")
    if name.lower() == "sha1" and len(value) == 32:
        return base64.b32decode(value.upper()).hex()
    return digest


def parse(data: bytes) -> tuple:
    """The fields of ``RECORD_SCHEMA``."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in
              (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = rest[:int(fields.get("content-length", 0))]
    kind = fields.get("warc-type")
    payload = (block.partition(b"\r\n\r\n")[2]
               if fields.get("content-type", "").startswith("application/http") else block)
    length = int(fields.get("x-payload-length", len(payload)))
    return (kind, fields.get("warc-record-id"), fields.get("warc-refers-to"),
            fields.get("warc-target-uri"), hex_digest(fields.get("warc-payload-digest")), length,
            None if kind == "revisit" else payload)


def read_warc(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the gzip-compressed archives in ``path``, as ``RECORD_SCHEMA``.

    SHA-1 payload digests are given in hexadecimal. Revisits have no payload. A record
    that is cut off at the end of its file is left out. An empty folder gives an empty result.
    """
    ranges = (spark.read.format("binaryFile").load(path).filter("length > 0")
              .select("path", "length", F.explode(F.sequence(
                  F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(range_bytes).cast("bigint")))
                  .alias("start")))
    ranges = ranges.repartition(max(1, min(100_000, ranges.count())), "path", "start")
    names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for b in batches:
            for uri, _, start in zip(*(c.to_pylist() for c in b.columns)):
                file, size = open_file(uri)
                with file:
                    rows, held = [], 0
                    for data in records_in(file, size, start, min(size, start + range_bytes)):
                        rows.append(parse(data))
                        held += len(data)
                        if held > 8 << 20:
                            yield batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield batch(rows)
    return ranges.mapInArrow(run, RECORD_SCHEMA)
