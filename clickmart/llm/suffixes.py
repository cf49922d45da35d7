"""Removing long byte strings that occur more than once in a corpus.

A repeated string is found by sorting suffixes: equal beginnings become
neighbours. Sorting the suffix of every byte would move the corpus hundreds of
times, so suffixes are taken in three rounds:

1. In each text, every stretch of ``length`` bytes picks the position inside it
   whose leading token (a few bytes) hashes lowest. Copies of a stretch pick the
   same position, so a repeated stretch always has a repeated leading token.
   Stretches next to each other mostly pick the same one and go as one suffix.
2. Where a leading token is repeated but the stretches around it differ, they are
   cut into blocks of a few stretches, counted from the token. The bytes that all
   stretches of a block share are its leading token: if those are unique, so is
   each of its stretches.
3. Where a block's token is repeated but the block isn't, each of its stretches
   becomes a suffix of its own.

All rounds deal the suffixes over sorted ranges of leading tokens, found from
samples, sort each range, and compare neighbours, also across the boundaries of
ranges. A token shared by very many texts just fills several ranges. Strings are
compared by 64-bit fingerprints of all their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.sources.scratch import Scratch

LENGTH = 200
TOKEN = 48
CHUNK = 1 << 20
BATCH = 10_000
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + 1
FIRST, LAST = 1, 2


def powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base % (1 << 64), np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class Fingerprints:
    """64-bit fingerprints of any substring of a chunk of bytes, from running sums."""

    up, down = powers(BASE, 1), powers(BASE, 1)

    def __init__(self, data: np.ndarray):
        n = len(data)
        if len(self.up) < n + 1:
            size = max(2 * len(self.up), n + 1)
            Fingerprints.up, Fingerprints.down = (powers(BASE, size),
                                                  powers(pow(BASE, -1, 1 << 64), size))
        self.sums = np.zeros(n + 1, np.uint64)
        np.add.accumulate(BYTE_VALUES[data] * self.up[:n], out=self.sums[1:])

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.down[:len(self.sums)][start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))

    def all(self, length: int) -> np.ndarray:
        """Of every substring of this length."""
        n = len(self.sums) - length
        return self(slice(0, n), slice(length, None))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def leading_places(tokens: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` tokens in a row, where the one that hashes lowest begins."""
    low = np.uint64(0xFFFFFFFF)
    places = tokens & ~low | np.arange(len(tokens), dtype=np.uint64)
    return (sliding_minimum(places, width) & low).astype(np.int64)


def leading_suffixes(text: bytes, length: int, token: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays (token, rest, at, n): runs of ``n`` stretches from byte ``at`` on.

    All stretches of a run picked the same leading token; ``rest`` is a fingerprint
    of everything the run covers.
    """
    for offset in range(0, max(0, len(text) - length + 1), CHUNK):
        data = np.frombuffer(text, np.uint8, offset=offset,
                             count=min(CHUNK + length - 1, len(text) - offset))
        prints = Fingerprints(data)
        tokens = prints.all(token)
        picked = leading_places(tokens, length - token + 1)
        at = np.concatenate([[0], np.nonzero(np.diff(picked))[0] + 1])
        n = np.diff(np.append(at, len(picked)))
        place = picked[at]
        rest = prints(at, at + n + length - 1) + (place - at).astype(np.uint64)
        yield tokens[place], rest, at + offset, n


def block_suffixes(text: bytes, at: np.ndarray, n: np.ndarray, length: int, token: int,
                   block: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays (token, rest, at, n): blocks that hold the runs of ``n`` stretches from ``at`` on.

    The stretches of a run picked the same leading token. Outer blocks may hold other
    stretches as well; no block comes twice.
    """
    before = np.empty(0, np.int64)
    for chunk in np.unique(at // CHUNK):
        here = at // CHUNK == chunk
        low = max(0, int(at[here].min()) - block + 1)
        high = min(len(text), int((at + n)[here].max()) + length + block - 2)
        prints = Fingerprints(np.frombuffer(text, np.uint8, offset=low, count=high - low))
        first, size = at[here] - low, n[here]
        place = leading_places(prints.all(token), length - token + 1)[first]
        begin = ((first - (first - place) % block)[:, None]
                 + np.arange(0, size.max() + block, block))
        before = np.setdiff1d(begin[begin < (first + size)[:, None]] + low, before)
        begin = before - low
        start, end = np.maximum(begin, 0), np.minimum(begin + block, high - low - length + 1)
        rest = prints(start, end + length - 1) + (start - begin).astype(np.uint64)
        yield prints(begin + block - 1, begin + length), rest, start + low, end - start


def single_suffixes(text: bytes, at: np.ndarray, n: np.ndarray,
                    length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays (token, rest, at, n): every stretch of the given runs once."""
    for s, e in zip(*(x.tolist() for x in merge_spans(at, at + n))):
        for s in range(s, e, CHUNK):
            count = min(CHUNK, e - s)
            part = np.frombuffer(text, np.uint8, offset=s, count=count + length - 1)
            yield (Fingerprints(part).all(length), np.zeros(count, np.uint64),
                   np.arange(s, s + count), np.ones(count, np.int64))


def compare_neighbours(suffixes: DataFrame) -> DataFrame:
    """(row, at, n, whole, partly) for suffixes whose leading token is repeated.

    ``suffixes`` is a stored table (token, rest, row, at, n). ``whole`` tells
    whether another one is equal altogether. ``partly`` tells whether its stretches
    have to be compared one by one, because the token also begins something else;
    of equal suffixes, one or two are told to.
    """
    spark = suffixes.sparkSession
    order = ["token", "rest", "row", "at"]
    ranges = (suffixes.select(*order, "n")
              .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
              .sortWithinPartitions(*order).withColumn("range", F.spark_partition_id()))
    names = [*order, "n", "range", "whole", "partly", "side"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit(rows: np.ndarray, equal: np.ndarray, other: np.ndarray,
                 side: np.ndarray) -> pa.RecordBatch:
            """``equal`` and ``other`` tell of each pair of neighbours, from before the first."""
            whole, partly = equal[:-1] | equal[1:], other[:-1] | other[1:]
            keep = whole | partly | (side > 0)
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c[keep]) for c in rows), pa.array(whole[keep]),
                 pa.array(partly[keep]), pa.array(side[keep])], names)
        held, before, first = np.empty((6, 0), np.int64), (False, False), FIRST
        for b in batches:  # the last row waits for its next neighbour
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in b.columns])], axis=1)
            same = rows[0, 1:] == rows[0, :-1]
            equal = np.append(before[0], same & (rows[1, 1:] == rows[1, :-1]))
            other = np.append(before[1], same & ~equal[1:])
            if rows.shape[1] > 1:
                side = np.zeros(rows.shape[1] - 1, np.int64)
                side[0], first = first, 0
                yield emit(rows[:, :-1], equal, other, side)
            held, before = rows[:, -1:], (equal[-1], other[-1])
        if held.shape[1]:
            yield emit(held, np.array([before[0], False]), np.array([before[1], False]),
                       np.array([first | LAST], np.int64))
    compared = Scratch(spark, "suffixes").store(
        ranges.withColumn("range", F.col("range").cast("bigint")).mapInArrow(
            run, "token bigint, rest bigint, row bigint, at bigint, n bigint, range bigint, "
                 "whole boolean, partly boolean, side bigint"))
    # The outer rows of each range, two at most, also have neighbours in the next ranges.
    outer = sorted((list(r) for r in compared.filter("side > 0").collect()),
                   key=lambda r: (r[:4], r[8]))
    for a, b in zip(outer, outer[1:]):
        if a[5] != b[5] and a[0] == b[0]:
            flag = 6 if a[1] == b[1] else 7
            a[flag] = b[flag] = True
    columns = ["row", "at", "n", "whole", "partly"]
    edges = spark.createDataFrame([(r[2], r[3], r[4], r[6], r[7]) for r in outer],
                                  "row bigint, at bigint, n bigint, whole boolean, partly boolean")
    return (compared.filter("side = 0").select(*columns).unionByName(edges)
            .filter("whole or partly"))


def merge_spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that overlapping or touching spans cover."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.append(True, start[1:] > reach[:-1])[:len(start)]
    return start[new], reach[np.append(np.nonzero(new)[0][1:] - 1, len(start) - 1)[:new.sum()]]


SUFFIX = "token bigint, rest bigint, row bigint, at bigint, n bigint"


def suffix_batches(suffixes: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Rows of ``SUFFIX`` from (row, arrays), in batches of ``BATCH`` rows or more."""
    def batch() -> pa.RecordBatch:
        token, rest, row, at, n = map(np.concatenate, zip(*held))
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, (token.view(np.int64), rest.view(np.int64), row, at, n))],
            ["token", "rest", "row", "at", "n"])
    held, size = [], 0
    for row, (token, rest, at, n) in suffixes:
        held.append((token, rest, np.full(len(at), row), at, n))
        size += len(at)
        if size >= BATCH:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def spans_by_text(found: DataFrame) -> DataFrame:
    """(row, whole, partly): each text's spans (at, n) of either kind."""
    spans = [F.collect_list(F.when(F.col(k), F.struct("at", "n"))).alias(k)
             for k in ("whole", "partly")]
    return found.distinct().groupBy("row").agg(*spans)


def find_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 length: int = LENGTH, token: int = TOKEN) -> DataFrame:
    """For every row: (id, n_bytes, n_removed, spans, kept_sha256).

    ``spans`` are the maximal runs (start, end) of UTF-8 bytes covered by strings of
    ``length`` bytes that also start anywhere else in the table, in the same text
    included, where they may overlap. ``kept_sha256`` is the digest of the other
    bytes. NULL counts as empty; texts under ``length`` bytes have no spans; all
    copies of a repeated row lose the same bytes. Other columns are ignored; an
    empty table gives an empty result.
    """
    scratch = Scratch(df.sparkSession, "suffixes")
    data = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    texts = df.select(F.xxhash64(F.col(id_col), data).alias("row"), F.col(id_col).alias("id"),
                      data.alias("data"))

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return suffix_batches(
            (row, suffixes) for b in batches for row, text in zip(b.column(0).to_numpy(), b.column(1))
            for suffixes in leading_suffixes(text.as_py(), length, token))
    runs = compare_neighbours(scratch.store(
        texts.filter(F.octet_length("data") >= length).select("row", "data")
        .mapInArrow(lead, SUFFIX)))
    scratch.drop(scratch.count)
    marked = scratch.store(texts.join(spans_by_text(runs), "row", "left").select(
        "row", "id", F.octet_length("data").cast("bigint").alias("n_bytes"),
        F.when(F.col("whole").isNull(), F.sha2("data", 256)).alias("kept_sha256"),
        F.when(F.col("whole").isNotNull(), F.col("data")).alias("data"), "whole", "partly"))
    some = marked.filter(F.col("whole").isNotNull())
    block = max(1, length // 12)

    def partly(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for b in batches:
            for row, text, runs in zip(b.column(0).to_numpy(), b.column(1), b.column(2)):
                yield row, text.as_py(), *(runs.values.field(k).to_numpy() for k in ("at", "n"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return suffix_batches(
            (row, suffixes) for row, text, at, n in partly(batches)
            for suffixes in block_suffixes(text, at, n, length, token, block))

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return suffix_batches((row, suffixes) for row, text, at, n in partly(batches)
                              for suffixes in single_suffixes(text, at, n, length))

    def compare(rows: DataFrame, suffixes: Callable) -> DataFrame:
        """Compare the suffixes made of each text's ``partly`` spans."""
        found = compare_neighbours(scratch.store(
            rows.filter(F.size("partly") > 0).select("row", "data", "partly")
            .mapInArrow(suffixes, SUFFIX)))
        scratch.drop(scratch.count)
        return found
    in_blocks = compare(some, blocks)
    differing = spans_by_text(in_blocks.filter("partly")).select("row", "partly")
    alone = compare(some.select("row", "data").join(differing, "row"), single)
    found = (spans_by_text(in_blocks.unionByName(alone).filter("whole"))
             .select("row", F.col("whole").alias("parts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            spans, digests = [], []
            for text, whole, parts in zip(b.column(2), b.column(3).to_pylist(),
                                          b.column(4).to_pylist()):
                repeated = whole + (parts or [])
                at = np.array([r["at"] for r in repeated], np.int64)
                n = np.array([r["n"] for r in repeated], np.int64)
                start, end = merge_spans(at, at + n + length - 1) if len(at) else (at, at)
                text, kept, last = memoryview(text.as_py()), hashlib.sha256(), 0
                for s, e in zip(start.tolist(), end.tolist()):
                    kept.update(text[last:s])
                    last = e
                kept.update(text[last:])
                spans.append([{"start": s, "end": e} for s, e in zip(start.tolist(), end.tolist())])
                digests.append(kept.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(digests, pa.string())], ["id", "n_bytes", "spans", "kept_sha256"])
    kind = "array<struct<start: bigint, end: bigint>>"
    id_kind = texts.schema["id"].dataType.simpleString()
    repeated = (some.join(found, "row", "left").select("id", "n_bytes", "data", "whole", "parts")
                .mapInArrow(cut, f"id {id_kind}, n_bytes bigint, spans {kind}, kept_sha256 string"))
    clean = marked.filter(F.col("whole").isNull()).select(
        "id", "n_bytes", F.array().cast(kind).alias("spans"), "kept_sha256")
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda s, x: s + x["end"] - x["start"])
    return repeated.unionByName(clean).select(
        F.col("id").alias(id_col), "n_bytes", removed.alias("n_removed"), "spans", "kept_sha256")
