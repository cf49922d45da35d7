"""Connected components of a graph held as an edge table.

Alternates two star operations until the edges form stars: the large star
links each node's larger neighbours to its smallest neighbour, the small star
does the same for the smaller ones. The number of rounds grows with the
logarithm of the longest chain, not with its length. Every step is a minimum
per node (reduced before its shuffle) and a join back to the edges, so a node
with very many links is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.sources.scratch import Scratch


def _directed(edges: DataFrame) -> DataFrame:
    return (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .filter(F.col("a") != F.col("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.filter(F.col("b") > F.col("a")).join(smallest, "a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    others = (edges.join(smallest, "a").filter(F.col("b") != F.col("m"))
              .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return others.unionByName(smallest.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has an edge to another node.

    ``component`` is the smallest node of the component. Edges with a NULL end
    are ignored. Nodes may be of any ordered type.
    """
    scratch = Scratch(edges.sparkSession, "components")
    table = scratch.store(_directed(edges.select(F.col(a).alias("a"), F.col(b).alias("b"))))

    def state(t: DataFrame) -> tuple:
        return tuple(t.agg(F.count("a"), F.expr("bit_xor(xxhash64(a, b))")).first())

    before = state(table)
    while before[0]:
        table = scratch.store(_small_star(_large_star(table).distinct()).distinct())
        scratch.drop(scratch.count - 1)
        after = state(table)
        if after == before:
            break
        before = after
    return (table.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(table.select(F.col("b").alias("node"), F.col("b").alias("component"))
                         .distinct()))
