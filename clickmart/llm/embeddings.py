"""Embedding near-duplicates by dual traversal of cover trees.

Equal vectors are collapsed first. The different ones of a label are dealt into
blocks by their nearest pivot, and each block is indexed by a cover tree: nested
levels of balls whose radii halve. Two blocks are searched together by walking
both trees at once; a pair of balls is dropped when their centres lie further
apart than the threshold and both radii allow. What is left is compared exactly.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.components import connected_components
from clickmart.llm.links import Forest
from clickmart.sources.scratch import Scratch

BLOCK = 1024
LEAF = 8
PIVOT_SAMPLE = 4096
MAX_PIVOTS = 256
SLACK = 1e-7


def distance(cosine: np.ndarray | float) -> np.ndarray:
    """Distance of two unit vectors with this cosine."""
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * cosine))


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = np.asarray(vectors, np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class CoverTree:
    """Nested balls over unit vectors.

    Every node is a run ``start[n]:end[n]`` of the reordered vectors; its centre
    is the first of them and ``radius[n]`` reaches all of them. The children of a
    node lie within half the radius of its level, and the first child keeps the
    parent's centre. ``items`` are the vectors' places in the input.
    """

    def __init__(self, vectors: np.ndarray):
        apart = distance(vectors @ vectors.T)
        self.start: list[int] = []
        self.end: list[int] = []
        self.radius: list[float] = []
        self.children: list[np.ndarray] = []
        order: list[int] = []
        self._add(apart, np.arange(len(vectors)), float(apart[0].max()), order)
        self.items = np.array(order)
        self.vectors = vectors[self.items]
        self.start, self.end = np.array(self.start), np.array(self.end)
        self.radius = np.array(self.radius)

    def _add(self, apart: np.ndarray, members: np.ndarray, level: float, order: list[int]) -> int:
        node = len(self.start)
        self.start.append(len(order))
        self.end.append(len(order) + len(members))
        self.radius.append(float(apart[members[0], members].max()))
        self.children.append(np.empty(0, np.int64))
        if len(members) <= LEAF or self.radius[node] < 1e-6:
            order.extend(members)
            return node
        level = min(level, self.radius[node]) / 2
        parts, rest = [], members
        while len(rest):
            near = apart[rest[0], rest] <= level
            near[0] = True
            parts.append(rest[near])
            rest = rest[~near]
        self.children[node] = np.array([self._add(apart, p, level, order) for p in parts])
        return node

    def below(self, node: int) -> np.ndarray:
        """The node's children, or itself if it has none."""
        return self.children[node] if len(self.children[node]) else np.array([node])


def close_pairs(a: CoverTree, b: CoverTree, cosine: float) -> Iterator[tuple]:
    """Arrays (i, j) of places in ``a`` and ``b`` whose vectors reach ``cosine``."""
    reach, stack = distance(cosine) + SLACK, [(0, 0)]
    while stack:
        x, y = stack.pop()
        if not len(a.children[x]) and not len(b.children[y]):
            i, j = np.nonzero(a.vectors[a.start[x]:a.end[x]] @ b.vectors[b.start[y]:b.end[y]].T
                              >= cosine)
            yield i + a.start[x], j + b.start[y]
            continue
        xs, ys = a.below(x), b.below(y)
        cosines = a.vectors[a.start[xs]] @ b.vectors[b.start[ys]].T
        i, j = np.nonzero(distance(cosines) <= reach + a.radius[xs][:, None] + b.radius[ys])
        xs, ys = xs[i], ys[j]
        single = (a.end[xs] - a.start[xs] == 1) & (b.end[ys] - b.start[ys] == 1)
        hit = single & (cosines[i, j] >= cosine)
        yield a.start[xs[hit]], b.start[ys[hit]]
        stack.extend(zip(xs[~single], ys[~single]))


def spread_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` vectors, each the furthest from those before it."""
    chosen, far = [0], distance(vectors @ vectors[0])
    while len(chosen) < count and far.max() > 1e-6:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, distance(vectors @ vectors[chosen[-1]]))
    return vectors[chosen]


def _trees(nodes: DataFrame, block: int) -> DataFrame:
    """(label, size, block, centre, radius, tree), a row per block of vectors."""
    groups = nodes.groupBy("label", "size").agg(F.count(F.lit(1)).alias("n"))
    largest = groups.agg(F.max("n")).first()[0] or 1
    sample = nodes.orderBy(F.xxhash64("node")).limit(PIVOT_SAMPLE).select("size", "vector")
    by_size: dict[int, list] = {}
    for r in sample.collect():
        by_size.setdefault(r["size"], []).append(r["vector"])
    count = min(MAX_PIVOTS, -(-largest // block))
    pivots = {k: spread_pivots(unit(np.array(v)), count) for k, v in by_size.items()}

    def cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            cells = [int((pivots[len(v)] @ unit(np.array([v]))[0]).argmax())
                     if len(v) in pivots else 0 for v in b.column(4).to_pylist()]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(cells, pa.int32())],
                                             [*b.schema.names, "cell"])
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    celled = Scratch(nodes.sparkSession, "embeddings").store(
        nodes.mapInArrow(cell, f"{kinds}, cell int"))
    parts = celled.groupBy("label", "size", "cell").agg(
        F.ceil(F.count(F.lit(1)) / block).alias("parts"))
    dealt = (celled.join(parts, ["label", "size", "cell"])
             .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts"))))

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        vectors = unit(np.stack(frame["vector"].to_numpy()))
        tree = CoverTree(vectors)
        nodes, n = frame["node"].to_numpy()[tree.items], frame["n"].to_numpy()[tree.items]
        first = frame.iloc[0]
        return pd.DataFrame({"label": [first["label"]], "size": [first["size"]],
                             "block": [(int(first["cell"]) << 32) + int(first["part"])],
                             "centre": [tree.vectors[0]], "radius": [float(tree.radius[0])],
                             "tree": [pickle.dumps((tree, nodes, n))]})
    kind = nodes.schema["label"].dataType.simpleString()
    return dealt.groupBy("label", "size", "cell", "part").applyInPandas(
        build, f"label {kind}, size int, block bigint, centre array<double>, radius double, "
               "tree binary")


def _links(trees: DataFrame, cosine: float) -> DataFrame:
    """(node, links, other): close vectors found in a pair of blocks, and a connecting node."""
    spark = trees.sparkSession
    heads = trees.select("label", "size", "block", "centre", "radius")
    dot = F.aggregate(F.zip_with("a.centre", "b.centre", lambda x, y: x * y), F.lit(0.0),
                      lambda s, x: s + x)
    pairs = (heads.alias("a").join(heads.alias("b"), ["label", "size"])
             .filter("a.block <= b.block")
             .filter(F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * dot)) <= F.col("a.radius")
                     + F.col("b.radius") + float(distance(cosine)) + SLACK)
             .select("label", "size", F.col("a.block").alias("block"),
                     F.col("b.block").alias("other")))
    blob = trees.select("label", "size", "block", "tree")
    both = (pairs.join(blob, ["label", "size", "block"]).withColumnRenamed("tree", "a")
            .join(blob.withColumnRenamed("block", "other").withColumnRenamed("tree", "b"),
                  ["label", "size", "other"])
            .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")),
                         "label", "size", "block", "other")
            .select("a", "b", (F.col("block") == F.col("other")).alias("same")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right, same in zip(*batch.columns):
                (a, nodes_a, n_a), (b, nodes_b, n_b) = map(pickle.loads, (left.as_py(),
                                                                          right.as_py()))
                same, m = same.as_py(), len(nodes_a)
                links = np.zeros(m + len(nodes_b), np.int64)
                forest = Forest(len(links))
                for i, j in close_pairs(a, b, cosine):
                    if same:
                        i, j = i[i != j], j[i != j]
                    np.add.at(links, i, n_b[j])
                    if not same:
                        np.add.at(links, m + j, n_a[i])
                    forest.link(i, j if same else m + j)
                nodes = np.concatenate([nodes_a, nodes_b])
                hit = np.nonzero(links)[0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[hit]), pa.array(links[hit]),
                     pa.array(nodes[forest.root[hit]])], ["node", "links", "other"])
    return both.mapInArrow(search, "node bigint, links bigint, other bigint")


def label_close_vectors(df: DataFrame, cosine: float = 0.93, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label",
                        block: int = BLOCK) -> DataFrame:
    """For every row: (id, n_links, component_id, kept).

    Two vectors of the same label and length are linked when their cosine, in
    double precision, is at least ``cosine`` (which is above 0). ``n_links`` counts the other
    rows linked to a row, ``component_id`` is the smallest id reachable over
    links and ``kept`` tells whether that is the row's own. A vector that is
    NULL, zero, or holds NULL or non-finite numbers, or has no label, is linked
    to nothing. Repeated rows are linked to each other. Other columns are
    ignored; an empty table gives an empty result.
    """
    spark = df.sparkSession
    scratch = Scratch(spark, "embeddings")
    rows = df.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                     F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    usable = F.coalesce(F.col("label").isNotNull() & finite
                        & F.exists("vector", lambda x: x != 0), F.lit(False))
    nodes = scratch.store(
        rows.filter(usable).groupBy("label", "vector")
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .select(F.monotonically_increasing_id().alias("node"), "label",
                F.size("vector").alias("size"), "n", "vector", "first_id"))
    found = scratch.store(_links(scratch.store(
        _trees(nodes.drop("first_id"), block)), cosine))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "node", "other")
    members = (nodes.join(links, "node", "left").join(groups, "node", "left")
               .select("label", "vector", "first_id",
                       (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component")))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "component").select("label", "vector", "n_links",
                                                       "component_id")
    linked = rows.filter(usable).join(named, ["label", "vector"]).select(
        "id", "n_links", "component_id")
    alone = rows.filter(~usable).select("id", F.lit(0).cast("bigint").alias("n_links"),
                                        F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
