"""Token ids in compressed binary files, by planes.

A folder holds the documents in ascending order of their ids, cut into files. A file
is a stream of 32-bit token ids in blocks of fixed size. Each block is transposed, so
that equal bytes (or bits) of all its ids lie together as one plane, and each plane is
compressed by itself: the upper planes of a small vocabulary nearly vanish. An index at
the end tells where planes and documents lie, so a reader decodes only the blocks it needs.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.tokens import text_tokens
from clickmart.sources.scratch import Scratch

FILE_BYTES = 64 << 20  # text in a file
ROW_BYTES = 32  # what a document adds to a file besides its text
BLOCK = 1 << 16
LEVEL = 3
TAIL = 16  # hexadecimal digits that end a file: the size of its index


def to_planes(ids: np.ndarray, bits: int = 8) -> list[bytes]:
    """The ids of a block as planes of their 1st, 2nd, ... byte (``bits`` 8) or bit (1)."""
    parts = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits == 1:
        return [p.tobytes() for p in np.packbits(
            np.unpackbits(parts, axis=1, bitorder="little").T, axis=1)]
    return [p.tobytes() for p in parts.T]


def from_planes(planes: list[bytes], count: int, bits: int = 8) -> np.ndarray:
    """The ids that :func:`to_planes` took apart."""
    parts = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if bits == 1:
        parts = np.packbits(np.unpackbits(parts, axis=1, count=count).T, axis=1,
                            bitorder="little").T
    return np.ascontiguousarray(parts.T).view("<u4").reshape(-1)


class TokenFileWriter:
    """Builds one file from documents; every piece it yields is followed by a newline."""

    def __init__(self, number: int, block: int = BLOCK, bits: int = 8):
        self.block, self.bits, self.held, self.size = block, bits, bytearray(), 0
        self.index = {"number": number, "block": block, "bits": bits, "planes": [],
                      "documents": [], "lengths": []}
        self.zstd = zstandard.ZstdCompressor(level=LEVEL)

    def add(self, doc_id: str | None, ids: bytes) -> Iterator[bytes]:
        """Take a document's ids as little-endian 32-bit numbers."""
        self.index["documents"].append(doc_id)
        self.index["lengths"].append(len(ids) // 4)
        self.held += ids
        while len(self.held) >= 4 * self.block:
            yield self.flush()

    def flush(self) -> bytes:
        ids = np.frombuffer(bytes(self.held[:4 * self.block]), "<u4")
        del self.held[:4 * self.block]
        planes = [self.zstd.compress(p) for p in to_planes(ids, self.bits)]
        self.index["planes"].append([self.size, *map(len, planes)])
        data = b"".join(planes)
        self.size += len(data) + 1
        return data

    def finish(self) -> Iterator[bytes]:
        if self.held:
            yield self.flush()
        index = self.zstd.compress(json.dumps(self.index).encode())
        yield index + b"%0*x" % (TAIL, len(index))


class TokenFile:
    """Random access to the ids of one file, given as bytes or a memory map."""

    def __init__(self, data: bytes):
        self.data, self.zstd = memoryview(data), zstandard.ZstdDecompressor()
        end = len(data) - TAIL - 1
        size = int(bytes(self.data[end:end + TAIL]), 16)
        index = json.loads(self.zstd.decompress(self.data[end - size:end]))
        self.number, self.block, self.bits = index["number"], index["block"], index["bits"]
        self.planes, self.documents = index["planes"], index["documents"]
        self.starts = [0, *accumulate(index["lengths"])]
        self.last: tuple[int, np.ndarray] = (-1, np.zeros(0, "<u4"))

    def block_ids(self, number: int) -> np.ndarray:
        if self.last[0] != number:
            at, *sizes = self.planes[number]
            ends = [at, *accumulate(sizes, initial=at)][1:]
            planes = [self.zstd.decompress(self.data[a:b]) for a, b in zip(ends, ends[1:])]
            count = min(self.block, self.starts[-1] - number * self.block)
            self.last = number, from_planes(planes, count, self.bits)
        return self.last[1]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from place ``start`` up to ``stop`` of the file."""
        stop = min(stop, self.starts[-1])
        parts = [self.block_ids(b)[max(0, start - b * self.block):stop - b * self.block]
                 for b in range(start // self.block, -(-stop // self.block))]
        return np.concatenate(parts) if parts else np.zeros(0, "<u4")


def write_token_files(df: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 2, bits: int = 8,
                      file_bytes: int = FILE_BYTES) -> None:
    """Encode the texts of ``df`` and write them to the new folder ``path``.

    Documents are in ascending order of their ids over all files; NULL comes first, and
    rows with equal ids are ordered by a hash of their text. Each document ends with
    ``end_id``; NULL and empty texts have nothing else. Other columns are ignored, and an
    empty table gives a folder without token files. Files hold about ``file_bytes`` of
    text, less where the session has cores to spare. Spark's text writer commits them, so
    lost tasks leave no half files in any store. ``tokenizer`` is a path that every
    executor can read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = df.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("hash"))
    size = rows.agg(F.sum(F.octet_length("text") + F.lit(ROW_BYTES)).alias("n")).first()["n"] or 0
    files = max(-(-size // file_bytes), df.sparkSession.sparkContext.defaultParallelism)
    ordered = (rows.repartitionByRange(files, "id", "hash").sortWithinPartitions("id", "hash")
               .select(F.col("id").cast("string"), "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_tokens(tokenizer), np.array([end_id], "<u4").tobytes()
        file = TokenFileWriter(TaskContext.get().partitionId(), bits=bits)
        piece = lambda data: pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["value"])
        for b in batches:
            for doc_id, value in zip(b.column(0).to_pylist(), b.column(1)):
                yield from map(piece, file.add(doc_id, encode(value.as_py()) + end))
        if file.index["documents"]:
            yield from map(piece, file.finish())
    (ordered.mapInArrow(run, "value binary").select(F.col("value").cast("string").alias("value"))
     .write.option("lineSep", "\n").option("compression", "none").text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(id, file, start, ids) of every document in ``path``.

    ``id`` is text, ``file`` the number of its file, ``start`` its place there, and ``ids``
    are little-endian 32-bit numbers.
    """
    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(zip(*rows), (pa.string(), pa.int32(), pa.int64(), pa.binary()))
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in columns],
                                              ["id", "file", "start", "ids"])
        for b in batches:
            for content in b.column(0):
                file, rows, held = TokenFile(content.as_buffer()), [], 0
                for doc_id, start, stop in zip(file.documents, file.starts, file.starts[1:]):
                    rows.append((doc_id, file.number, start, file.ids(start, stop).tobytes()))
                    held += stop - start
                    if held > 1 << 20:
                        yield batch(rows)
                        rows, held = [], 0
                if rows:
                    yield batch(rows)
    return files.mapInArrow(run, "id string, file int, start bigint, ids binary")


def list_documents(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of every document, decoded from the files in ``path``.

    ``start`` counts the ids of all documents before it, in all files. Only the totals of
    the files pass through the driver.
    """
    found = Scratch(spark, "token-files").store(read_token_files(spark, path).select(
        "id", "file", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32")))
    sizes = found.groupBy("file").agg(F.sum("n_tokens").alias("n")).orderBy("file").collect()
    before = accumulate((r["n"] for r in sizes), initial=0)
    files = spark.createDataFrame([(r["file"], n) for r, n in zip(sizes, before)],
                                  "file int, before bigint")
    return found.join(F.broadcast(files), "file").select(
        "id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
