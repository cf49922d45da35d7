"""Exact deduplication of texts by skew-safe combining.

Equal texts meet in three stages, and each stage groups by the full text
beside its digest, so that two texts are only ever merged when they are equal:

1. every task combines the copies it reads itself,
2. the survivors of one digest are dealt over ``salts`` groups and merged there,
3. the winners of these groups are merged once more.

However often a text is repeated, a task passes on one row of it, and no task
of stage 2 or 3 gets more than a fraction of the copies. Rows then find the
winner of their text by its digest; should two different texts share a digest,
those rows are matched by their text instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.text import ascii_lower, keep_once
from clickmart.sources.scratch import Scratch

SALTS = 16


def sha256(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def _classes(rows: DataFrame, salts: int) -> DataFrame:
    """(digest, text, keep_id, group_size), a row for each different text."""
    winner = [F.max("id").alias("id"), F.sum("n").alias("n")]
    return (rows.select("digest", "text", "id", F.lit(1).cast("bigint").alias("n"),
                        (F.spark_partition_id() % salts).alias("salt"))
            .groupBy("digest", "salt", "text").agg(*winner)
            .groupBy("digest", "text").agg(*winner)
            .select("digest", "text", F.col("id").alias("keep_id"),
                    F.col("n").alias("group_size")))


def label_exact_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           salts: int = SALTS,
                           digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For every row: (id, keep_id, group_size, kept, text_sha256).

    Texts are equal when they are identical after lower-casing A-Z; NULL counts
    as empty. ``keep_id`` is the largest id among the rows of an equal text, and
    ``kept`` tells whether the row has that id. NULL ids lose against any other,
    and a text that only has NULL ids keeps a NULL id. Repeated rows (same id
    and text) count one by one in ``group_size`` and share their ``kept``. An
    empty table gives an empty result; other columns are ignored.
    """
    text = ascii_lower(F.col(text_col))
    rows = df.select(F.col(id_col).alias("id"), text.alias("text"), digest(text).alias("digest"))
    scratch = Scratch(df.sparkSession, "exact-dedup")
    by_digest = scratch.store(
        _classes(rows, salts).groupBy("digest")
        .agg(F.count(F.lit(1)).alias("texts"), F.max("keep_id").alias("keep_id"),
             F.max("group_size").alias("group_size")))
    columns = ["id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id"))
               .alias("kept"), "text_sha256"]
    sha = sha256(F.col("text")).alias("text_sha256")
    single = by_digest.filter("texts = 1").drop("texts")
    labels = rows.select("id", "digest", sha).join(single, "digest").select(*columns)
    shared = by_digest.filter("texts > 1").select("digest")
    if not shared.isEmpty():
        several = rows.join(shared, "digest", "left_semi")
        labels = labels.unionByName(
            several.join(_classes(several, salts), ["digest", "text"])
            .select("id", "keep_id", "group_size", sha).select(*columns))
    return labels.withColumnRenamed("id", id_col)


def drop_exact_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          salts: int = SALTS) -> DataFrame:
    """``df`` with one row of each text, the one :func:`label_exact_duplicates` keeps.

    Of rows that repeat both id and text, one stays. All columns are kept as
    they are, whatever their names.
    """
    text = ascii_lower(F.col(text_col))
    scratch = Scratch(df.sparkSession, "exact-dedup")
    kept = scratch.store(
        label_exact_duplicates(df, id_col, text_col, salts).filter("kept")
        .groupBy(F.col(id_col).alias("id"), F.col("text_sha256").alias("digest"))
        .agg(F.count(F.lit(1)).alias("rows")))
    return keep_once(df, kept, F.col(id_col), sha256(text))
