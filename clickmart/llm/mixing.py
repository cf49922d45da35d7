"""Mixing sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is
its source's repetition rate, target share over actual share. The number comes
from inverting the distribution at a value hashed from the document's id and a
seed: a document always gets the same count, whichever task or attempt
computes it, and no source is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCES_IN_PLAN = 10_000
MAX_STEP = 32.0


def tempered_weights(df: DataFrame, source_col: str = "source",
                     temperature: float = 2.0) -> DataFrame:
    """(source, weight): the share of each source to the power 1/temperature.

    Temperatures above 1 lift small sources and lower large ones.
    """
    return (df.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("n"))
            .select("source", F.pow("n", F.lit(1.0 / temperature)).alias("weight")))


def repetition_rates(df: DataFrame, weights: DataFrame, source_col: str = "source",
                     total: int | None = None) -> DataFrame:
    """(source, rate): how often a document of the source occurs on average.

    The rates give every source its share of ``weights`` in a mix of ``total``
    documents (default: as many as ``df`` has). Sources without a positive
    weight get 0; weights of sources that ``df`` lacks are left out of the total.
    """
    counts = df.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    given = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    both = (counts.alias("c")
            .join(given.alias("w"), F.col("c.source").eqNullSafe(F.col("w.source")), "left")
            .select("c.source", "n", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
                    .alias("weight")))
    sums = both.agg(F.sum("weight").alias("w"), F.sum("n").alias("n")).first()
    size = float(total if total is not None else sums["n"] or 0)
    whole = float(sums["w"] or 0.0)
    return both.select("source", (F.col("weight") * F.lit(size / whole if whole else 0.0)
                                  / F.col("n")).alias("rate"))


def poisson(rate: Column, uniform: Column) -> Column:
    """The smallest k whose cumulative Poisson probability exceeds ``uniform``.

    ``rate`` is at most ``MAX_STEP``; terms beyond ``8 + rate + 12 sqrt(rate)``
    lie below the resolution of ``uniform``.
    """
    terms = F.sequence(F.lit(1), (F.lit(8) + rate + 12 * F.sqrt(rate)).cast("int"))
    first = F.exp(-rate)
    state = F.struct(first.alias("p"), first.alias("below"), F.lit(0).alias("k"))
    return F.aggregate(
        terms, state,
        lambda s, k: F.struct((s["p"] * rate / k).alias("p"),
                              (s["below"] + s["p"] * rate / k).alias("below"),
                              (s["k"] + (s["below"] <= uniform).cast("int")).alias("k")),
        lambda s: s["k"])


def uniform_hash(*values: Column) -> Column:
    """A number in [0, 1) hashed from ``values``."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / F.lit(float(1 << 53))


def mix_sources(df: DataFrame, weights: DataFrame | Mapping[str, float], id_col: str = "doc_id",
                source_col: str = "source", total: int | None = None, seed: int = 0,
                copy_col: str | None = None) -> DataFrame:
    """Repeat and shuffle ``df`` so that its sources get the shares of ``weights``.

    ``weights`` has (source, weight), or maps one to the other. NULL is a source
    of its own. Each row is repeated by its own Poisson count, which may be 0;
    rows with the same id have the same count. All columns are kept;
    ``copy_col`` adds the number of the copy, from 0. The result is dealt at
    random over partitions and in random order within each. An empty table, or
    one whose sources all weigh nothing, gives an empty result.
    """
    spark = df.sparkSession
    if not isinstance(weights, DataFrame):
        weights = spark.createDataFrame(list(weights.items()), "source string, weight double")
    rates = repetition_rates(df, weights, source_col, total)
    # A rate above MAX_STEP is a sum of independent counts with smaller rates.
    rates = rates.select("source", "rate",
                         F.greatest(F.ceil(F.col("rate") / MAX_STEP), F.lit(1)).alias("steps"))
    if rates.limit(SOURCES_IN_PLAN + 1).count() <= SOURCES_IN_PLAN:
        rates = F.broadcast(rates)
    row_id = F.col("d.row")[id_col].cast("string")
    counts = F.aggregate(
        F.transform(F.sequence(F.lit(1), F.col("r.steps").cast("int")),
                    lambda i: poisson(F.col("r.rate") / F.col("r.steps"),
                                      uniform_hash(row_id, i, F.lit(seed)))),
        F.lit(0), lambda a, b: a + b)
    copies = (df.select(F.struct("*").alias("row"), F.col(source_col).alias("source")).alias("d")
              .join(rates.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")))
              .select("d.row", counts.alias("n")).filter("n > 0")
              .select("row", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("copy")))
    place = F.xxhash64(F.col("row")[id_col].cast("string"), "copy", F.lit(seed + 1))
    shuffled = copies.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    extra = [F.col("copy").alias(copy_col)] if copy_col else []
    return shuffled.select("row.*", *extra)
