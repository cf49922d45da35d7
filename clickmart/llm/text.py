"""Text normalisation shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is; NULL is empty.

    Texts of one byte per character take the fast built-in ``lower``.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def some_rows(df: DataFrame, n: int) -> DataFrame:
    """About ``n`` random rows from all over the table, or all rows if there are no more.

    For fitting a model: what the sample costs doesn't grow with the table.
    """
    return df.sample(min(1.0, n / max(df.count(), 1)), seed=7)


def keep_once(df: DataFrame, kept: DataFrame, row_id: Column, digest: Column) -> DataFrame:
    """The rows of ``df`` whose id and text digest are in ``kept``, each once.

    ``kept`` has (id, digest, rows); ``rows`` tells how often the pair occurs in
    ``df``. Only pairs that occur more than once are grouped.
    """
    rows = df.select(row_id.alias("id"), digest.alias("digest"), F.struct("*").alias("row"))
    same = (F.col("r.digest") == F.col("k.digest")) & F.col("r.id").eqNullSafe(F.col("k.id"))
    once = rows.alias("r").join(kept.filter("rows = 1").alias("k"), same, "left_semi")
    repeated = kept.filter("rows > 1")
    if not repeated.isEmpty():
        once = once.unionByName(
            rows.alias("r").join(repeated.alias("k"), same, "left_semi")
            .groupBy("id", "digest").agg(F.first("row").alias("row")))
    return once.select("row.*")
