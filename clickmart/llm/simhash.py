"""Near-duplicate detection by SimHash and exact tiled comparison.

A text's fingerprint holds, for each of 64 bits, the majority over the hashes
of its word shingles. Equal fingerprints are collapsed first. The different
ones are cut into tiles by the bit counts of their two halves: two fingerprints
within the radius differ by no more than the radius in these counts, so tile
pairs whose counts lie further apart are skipped. The others are compared
exactly with exclusive-or and bit counts, and every tile pair reports its links
as a forest, so a large group of near copies costs a link per member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.components import connected_components
from clickmart.llm.links import Forest
from clickmart.llm.text import keep_once
from clickmart.sources.scratch import Scratch

SEED = 42
TILE = 4096
WORDS_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3, seed: int = SEED) -> int:
    """64-bit SimHash of the word shingles of ``text``, as an unsigned number.

    A-Z are lower-cased and words are separated by ASCII white space. Repeated
    shingles count each time; a text of fewer words is one shingle, and a text
    without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split(None)
    if not words:
        return 0
    width = min(shingle, len(words))
    n = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, n, WORDS_AT_ONCE):
        end = min(n, start + WORDS_AT_ONCE)
        parts = zip(*(words[start + k:end + k] for k in range(width)))
        hashes = np.array([digest(b" ".join(p), seed) for p in parts], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def with_fingerprint(df: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(id, digest, fp) for every row.

    ``fp`` holds the 64 bits as a signed long, ``digest`` a hash that tells apart
    the texts of one id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.array([fingerprint(t.as_py(), shingle) for t in b.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array(fps.view(np.int64))], ["id", "digest", "fp"])
    rows = df.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"),
                     F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, digest bigint, fp bigint")


def near_fingerprints(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between two tiles, as a forest over their different fingerprints."""
    items, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    at_a, at_b = at[:len(a)], at[len(a):]
    forest = Forest(len(items))
    for start in range(0, len(a), 64):
        bits = np.bitwise_count(a[start:start + 64, None] ^ b[None, :])
        i, j = np.nonzero(bits <= radius)
        forest.link(at_a[start + i], at_b[j])
    child, root = forest.edges()
    return items[child], items[root]


def link_fingerprints(fps: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """(a, b): links that connect all fingerprints within ``radius`` bits of each other.

    ``fps`` holds different values in column ``fp``. The links connect exactly
    the groups that the full set of close pairs connects.
    """
    spark = fps.sparkSession
    cells = fps.select(
        "fp", F.bit_count(F.shiftrightunsigned("fp", 32)).cast("int").alias("high"),
        F.bit_count(F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF))).cast("int").alias("low"))
    sizes = cells.groupBy("high", "low").agg(
        F.ceil(F.count(F.lit(1)) / tile).alias("parts"))  # at most 33 x 33 rows
    tiles = Scratch(spark, "simhash").store(
        cells.join(F.broadcast(sizes), ["high", "low"])
        .groupBy("high", "low", F.pmod(F.xxhash64("fp"), "parts").alias("part"))
        .agg(F.collect_list("fp").alias("fps")))
    reach = [F.struct(F.lit(h).alias("h"), F.lit(w).alias("w"))
             for h in range(radius + 1) for w in range(-radius, radius + 1)
             if h + abs(w) <= radius and (h > 0 or w >= 0)]
    left = (tiles.withColumn("to", F.explode(F.array(*reach)))
            .select(F.col("high").alias("h0"), F.col("low").alias("w0"),
                    F.col("part").alias("p0"), F.col("fps").alias("a"),
                    (F.col("high") + F.col("to.h")).alias("high"),
                    (F.col("low") + F.col("to.w")).alias("low")))
    one_cell = (F.col("h0") == F.col("high")) & (F.col("w0") == F.col("low"))
    pairs = (left.join(tiles, ["high", "low"])
             .filter(~one_cell | (F.col("p0") <= F.col("part")))
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")),
                          "h0", "w0", "p0", "high", "low", "part")
             .select("a", F.col("fps").alias("b")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch.column(0), batch.column(1)):
                child, root = near_fingerprints(a.values.to_numpy().view(np.uint64),
                                                b.values.to_numpy().view(np.uint64), radius)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(child.view(np.int64)), pa.array(root.view(np.int64))], ["a", "b"])
    return pairs.mapInArrow(compare, "a bigint, b bigint")


def _components(df: DataFrame, id_col: str, text_col: str, shingle: int,
                radius: int) -> DataFrame:
    """(id, digest, fp, component_id) for every row."""
    rows = Scratch(df.sparkSession, "simhash").store(
        with_fingerprint(df, id_col, text_col, shingle))
    first = rows.groupBy("fp").agg(F.min("id").alias("first_id"))
    groups = connected_components(link_fingerprints(first.select("fp"), radius))
    members = (first.join(groups, first.fp == groups.node, "left")
               .select("fp", "first_id", F.coalesce("component", "fp").alias("component")))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(members.join(smallest, "component").select("fp", "component_id"), "fp")


def label_near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3, radius: int = 3) -> DataFrame:
    """For every row: (id, fingerprint, component_id).

    Rows are linked when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id reachable over links, NULL only when
    every id of the component is. NULL and empty texts have fingerprint 0 and
    are linked like any other. Repeated rows each get their row; an empty table
    gives an empty result; other columns are ignored.
    """
    return (_components(df, id_col, text_col, shingle, radius)
            .select(F.col("id").alias(id_col),
                    F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def drop_near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, radius: int = 3) -> DataFrame:
    """``df`` with one row of each group of near duplicates, that with its smallest id.

    Of rows that repeat id and text, one stays. Where several texts of a group
    share its smallest id, or all of them lack an id, each of these texts stays.
    All columns are kept as they are, whatever their names.
    """
    kept = Scratch(df.sparkSession, "simhash").store(
        _components(df, id_col, text_col, shingle, radius)
        .filter(F.col("id").eqNullSafe(F.col("component_id")))
        .groupBy("id", "digest").agg(F.count(F.lit(1)).alias("rows")))
    return keep_once(df, kept, F.col(id_col), F.xxhash64(text_col))
